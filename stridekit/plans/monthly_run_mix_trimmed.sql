-- Monthly main-run-type counts without rank, leaving out each athlete's last activity month.
WITH acts AS (SELECT DISTINCT * FROM activities),
m AS (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM acts),
bounds AS (SELECT athlete_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
months AS (
  SELECT athlete_id, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds),
types AS (SELECT * FROM (VALUES ('S'), ('M'), ('L'), ('I')) t(run_type)),
grid AS (SELECT * FROM months, types),
counts AS (SELECT athlete_id, month, run_type, count(*) AS n FROM m GROUP BY 1, 2, 3)
SELECT CAST(g.athlete_id AS BIGINT) AS athlete_id, g.month, g.run_type,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_runs
FROM grid g LEFT JOIN counts c
  ON g.athlete_id = c.athlete_id AND g.month = c.month AND g.run_type = c.run_type
WHERE year(g.month) > 2018 AND g.month < g.hi
