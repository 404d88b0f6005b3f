-- Weighted sums over the six weeks before each week, joined to a table of weights by lag.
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
lags AS (SELECT unnest(range(1, 7)) AS i),
weights AS (
  SELECT i, 1.0 / 6 AS simple_w, (7 - i) / 21.0 AS linear_w,
         exp(-2 * i / 7.0) / (SELECT sum(exp(-2 * j / 7.0)) FROM (SELECT i AS j FROM lags)) AS exp_w
  FROM lags),
pairs AS (
  SELECT a.athlete_id, a.week, b.total AS before, CAST((a.week - b.week) / 7 AS INTEGER) AS i
  FROM series a JOIN series b
    ON a.athlete_id = b.athlete_id AND b.week >= a.week - 42 AND b.week <= a.week - 7)
SELECT CAST(p.athlete_id AS BIGINT) AS athlete_id, p.week,
       CAST(sum(p.before * w.simple_w) AS DOUBLE) AS simple_avg,
       CAST(sum(p.before * w.linear_w) AS DOUBLE) AS linear_avg,
       CAST(sum(p.before * w.exp_w) AS DOUBLE) AS exp_avg
FROM pairs p JOIN weights w ON p.i = w.i
GROUP BY p.athlete_id, p.week
