-- Monthly counts of the four main run types on a month x run-type grid, ranked fewest first.
WITH acts AS (SELECT DISTINCT * FROM activities),
m AS (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM acts),
bounds AS (SELECT athlete_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
months AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds),
types AS (SELECT * FROM (VALUES ('S'), ('M'), ('L'), ('I')) t(run_type)),
grid AS (SELECT * FROM months, types),
counts AS (SELECT athlete_id, month, run_type, count(*) AS n FROM m GROUP BY 1, 2, 3),
filled AS (
  SELECT g.athlete_id, g.month, g.run_type, coalesce(c.n, 0) AS n_runs
  FROM grid g LEFT JOIN counts c
    ON g.athlete_id = c.athlete_id AND g.month = c.month AND g.run_type = c.run_type)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, month, run_type,
       CAST(n_runs AS BIGINT) AS n_runs,
       CAST(rank() OVER (PARTITION BY athlete_id, month ORDER BY n_runs) AS INTEGER) AS rt_rank
FROM filled
WHERE year(month) > 2018
