-- Sample standard deviation of the calendar weeks one to six weeks before each week.
WITH acts AS (SELECT DISTINCT * FROM activities),
wk AS (
  SELECT athlete_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week, sum(distance) AS total
  FROM acts GROUP BY 1, 2),
bounds AS (SELECT athlete_id, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
spine AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds),
series AS (
  SELECT s.athlete_id, s.week, coalesce(w.total, 0) AS total
  FROM spine s LEFT JOIN wk w ON s.athlete_id = w.athlete_id AND s.week = w.week)
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id, a.week,
       CAST(stddev_samp(b.total) AS DOUBLE) AS moving_std
FROM series a LEFT JOIN series b
  ON a.athlete_id = b.athlete_id AND b.week >= a.week - 42 AND b.week <= a.week - 7
GROUP BY a.athlete_id, a.week
