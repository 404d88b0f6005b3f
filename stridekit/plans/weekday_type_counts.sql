-- Runs per athlete, ISO weekday and main run type on a full 7 x 4 grid.
WITH acts AS (SELECT DISTINCT * FROM activities),
athletes AS (SELECT DISTINCT athlete_id FROM acts),
days AS (SELECT unnest(range(1, 8)) AS weekday),
types AS (SELECT * FROM (VALUES ('I'), ('L'), ('M'), ('S')) t(run_type)),
counts AS (
  SELECT athlete_id, isodow("timestamp") AS weekday, run_type, count(*) AS n
  FROM acts
  WHERE year("timestamp") > 2018 AND run_type NOT IN ('WU', 'WD')
  GROUP BY 1, 2, 3)
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id, CAST(d.weekday AS INTEGER) AS weekday,
       t.run_type, CAST(coalesce(c.n, 0) AS BIGINT) AS n_runs
FROM athletes a CROSS JOIN days d CROSS JOIN types t
LEFT JOIN counts c ON c.athlete_id = a.athlete_id AND c.weekday = d.weekday
                  AND c.run_type = t.run_type
