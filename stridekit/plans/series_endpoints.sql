-- First and last month of each athlete's monthly main-run-type series, with their counts.
WITH acts AS (SELECT DISTINCT * FROM activities),
m AS (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM acts),
bounds AS (SELECT athlete_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
months AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds),
types AS (SELECT * FROM (VALUES ('S'), ('M'), ('L'), ('I')) t(run_type)),
counts AS (SELECT athlete_id, month, run_type, count(*) AS n FROM m GROUP BY 1, 2, 3),
filled AS (
  SELECT g.athlete_id, g.month, g.run_type, coalesce(c.n, 0) AS n_runs
  FROM (SELECT * FROM months, types) g LEFT JOIN counts c
    ON g.athlete_id = c.athlete_id AND g.month = c.month AND g.run_type = c.run_type
  WHERE year(g.month) > 2018),
ends AS (SELECT athlete_id, run_type, min(month) AS lo, max(month) AS hi FROM filled GROUP BY 1, 2)
SELECT CAST(e.athlete_id AS BIGINT) AS athlete_id, e.run_type,
       e.lo AS first_month, CAST(f.n_runs AS BIGINT) AS first_runs,
       e.hi AS last_month, CAST(l.n_runs AS BIGINT) AS last_runs
FROM ends e
JOIN filled f ON f.athlete_id = e.athlete_id AND f.run_type = e.run_type AND f.month = e.lo
JOIN filled l ON l.athlete_id = e.athlete_id AND l.run_type = e.run_type AND l.month = e.hi
