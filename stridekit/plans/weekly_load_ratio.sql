-- Acute to chronic load: each calendar week's distance against the mean of the four
-- calendar weeks before it, in join form.
WITH acts AS (SELECT DISTINCT * FROM activities),
wk AS (
  SELECT athlete_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week,
         sum(distance) AS total
  FROM acts GROUP BY 1, 2),
bounds AS (SELECT athlete_id, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
spine AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds),
series AS (
  SELECT s.athlete_id, s.week, coalesce(w.total, 0) AS total
  FROM spine s LEFT JOIN wk w ON s.athlete_id = w.athlete_id AND s.week = w.week),
paired AS (
  SELECT a.athlete_id, a.week, any_value(a.total) AS total, avg(b.total) AS chronic
  FROM series a LEFT JOIN series b
    ON a.athlete_id = b.athlete_id AND b.week >= a.week - 28 AND b.week <= a.week - 7
  GROUP BY a.athlete_id, a.week)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, week, CAST(total AS DOUBLE) AS total_distance,
       CAST(chronic AS DOUBLE) AS chronic_distance,
       CASE WHEN chronic <> 0 THEN CAST(total / chronic AS DOUBLE) END AS load_ratio,
       coalesce(CASE WHEN chronic <> 0 THEN total / chronic > 1.5 END, false) AS spike
FROM paired
