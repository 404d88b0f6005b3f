-- Weekly distance against the six weeks before it, in join form: each week is paired with
-- the calendar weeks one to six weeks earlier.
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
  FROM spine s LEFT JOIN wk w ON s.athlete_id = w.athlete_id AND s.week = w.week),
pairs AS (
  SELECT a.athlete_id, a.week, a.total, b.total AS before
  FROM series a JOIN series b
    ON a.athlete_id = b.athlete_id
   AND b.week >= a.week - 42 AND b.week <= a.week - 7),
agg AS (
  SELECT athlete_id, week, any_value(total) AS total, sum(before) / 6 AS avg,
         stddev_samp(before) AS sd
  FROM pairs GROUP BY 1, 2)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, week,
       CAST(round(CAST(total AS DECIMAL(28, 9)), 1) AS DOUBLE) AS total_distance,
       CAST(round(CAST(avg AS DECIMAL(28, 9)), 1) AS DOUBLE) AS moving_avg,
       CAST(round(CAST(avg - sd AS DECIMAL(28, 9)), 1) AS DOUBLE) AS lower_bound,
       CAST(round(CAST(avg + sd AS DECIMAL(28, 9)), 1) AS DOUBLE) AS upper_bound
FROM agg
WHERE year(week) > 2018 OR weekofyear(week) = 1
