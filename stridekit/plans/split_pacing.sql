-- First- against second-half pace over each stored run's full splits (at least 0.95 km).
WITH acts AS (SELECT DISTINCT * FROM activities),
sp AS (
  SELECT DISTINCT activity_id, split_index, distance, "time" FROM activity_splits
  WHERE distance >= 0.95),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY split_index) AS k,
         count(*) OVER (PARTITION BY activity_id) AS n
  FROM sp),
per_run AS (
  SELECT activity_id, any_value(n) AS n,
         sum("time") FILTER (WHERE k <= n // 2) / sum(distance) FILTER (WHERE k <= n // 2) AS p1,
         sum("time") FILTER (WHERE k > n - n // 2) / sum(distance) FILTER (WHERE k > n - n // 2) AS p2
  FROM ranked WHERE n >= 2 GROUP BY activity_id)
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id, CAST(a.id AS BIGINT) AS id,
       strftime(a."timestamp", '%Y-%m-%d') AS date, CAST(r.n AS BIGINT) AS n_splits,
       CAST(r.p1 AS DOUBLE) AS first_half_pace, CAST(r.p2 AS DOUBLE) AS second_half_pace,
       CAST(r.p2 - r.p1 AS DOUBLE) AS split_delta, r.p2 < r.p1 AS negative_split
FROM per_run r JOIN acts a ON a.id = r.activity_id
