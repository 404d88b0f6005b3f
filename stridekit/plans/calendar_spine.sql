-- Every Monday from each athlete's first to last activity week, numbered from 1.
WITH wk AS (
  SELECT athlete_id, min(CAST(date_trunc('week', "timestamp") AS DATE)) AS lo,
         max(CAST(date_trunc('week', "timestamp") AS DATE)) AS hi
  FROM activities GROUP BY 1),
spine AS (
  SELECT athlete_id, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM wk)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, week,
       CAST((week - lo) / 7 + 1 AS INTEGER) AS week_no
FROM spine
