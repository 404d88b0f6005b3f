-- Gap-filled weekly distance: a calendar of every week per athlete, left-joined to totals.
WITH acts AS (SELECT DISTINCT * FROM activities),
wk AS (
  SELECT athlete_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week,
         sum(distance) AS total, count(*) AS n
  FROM acts GROUP BY 1, 2),
bounds AS (SELECT athlete_id, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
spine AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds)
SELECT CAST(s.athlete_id AS BIGINT) AS athlete_id, s.week,
       CAST(coalesce(w.total, 0) AS DOUBLE) AS total_distance,
       CAST(coalesce(w.n, 0) AS BIGINT) AS n_runs
FROM spine s LEFT JOIN wk w ON s.athlete_id = w.athlete_id AND s.week = w.week
