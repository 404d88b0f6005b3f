-- Weekly training load per athlete on the gap-filled calendar, with the mean over this and
-- the three calendar weeks before it, in join form.
WITH acts AS (SELECT DISTINCT * FROM activities),
wk AS (
  SELECT athlete_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week,
         sum(suffer_score) AS load, count(*) AS n
  FROM acts GROUP BY 1, 2),
bounds AS (SELECT athlete_id, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
spine AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds),
series AS (
  SELECT s.athlete_id, s.week, coalesce(w.load, 0) AS load, coalesce(w.n, 0) AS n
  FROM spine s LEFT JOIN wk w ON s.athlete_id = w.athlete_id AND s.week = w.week)
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id, a.week,
       CAST(any_value(a.load) AS BIGINT) AS training_load, CAST(any_value(a.n) AS BIGINT) AS n_runs,
       CAST(avg(b.load) AS DOUBLE) AS rolling_load
FROM series a JOIN series b
  ON a.athlete_id = b.athlete_id AND b.week >= a.week - 21 AND b.week <= a.week
GROUP BY a.athlete_id, a.week
