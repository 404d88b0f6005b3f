WITH runs AS (
    SELECT DISTINCT athlete_id, id, timestamp AS s, timestamp + to_seconds(greatest(time, 0)) AS e, distance, run_type
    FROM activities
), marked AS (
    SELECT *, max(e) OVER (PARTITION BY athlete_id ORDER BY s, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
    FROM runs
), numbered AS (
    SELECT *, sum(CASE WHEN last IS NULL OR s >= last + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY athlete_id ORDER BY s, id) AS n
    FROM marked
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, n ORDER BY run_type IN ('WU', 'WD'), distance DESC, id) AS r
    FROM numbered
)
SELECT athlete_id, min(s) AS session_start, max(e) AS session_end, count(*) AS n_runs, sum(distance) AS distance,
       sum(CASE WHEN run_type IN ('WU', 'WD') THEN distance ELSE 0 END) AS warmup_distance,
       max(id) FILTER (r = 1) AS main_id, max(run_type) FILTER (r = 1) AS run_type
FROM ranked GROUP BY athlete_id, n
