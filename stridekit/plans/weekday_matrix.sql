-- Run counts as a run type x weekday matrix per athlete.
WITH acts AS (SELECT DISTINCT * FROM activities),
athletes AS (SELECT DISTINCT athlete_id FROM acts),
types AS (SELECT * FROM (VALUES ('I'), ('L'), ('M'), ('S')) t(run_type)),
sel AS (
  SELECT athlete_id, isodow("timestamp") AS d, run_type FROM acts
  WHERE year("timestamp") > 2018 AND run_type NOT IN ('WU', 'WD'))
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id, t.run_type,
       CAST(count(s.d) FILTER (WHERE s.d = 1) AS BIGINT) AS day_1,
       CAST(count(s.d) FILTER (WHERE s.d = 2) AS BIGINT) AS day_2,
       CAST(count(s.d) FILTER (WHERE s.d = 3) AS BIGINT) AS day_3,
       CAST(count(s.d) FILTER (WHERE s.d = 4) AS BIGINT) AS day_4,
       CAST(count(s.d) FILTER (WHERE s.d = 5) AS BIGINT) AS day_5,
       CAST(count(s.d) FILTER (WHERE s.d = 6) AS BIGINT) AS day_6,
       CAST(count(s.d) FILTER (WHERE s.d = 7) AS BIGINT) AS day_7
FROM athletes a CROSS JOIN types t
LEFT JOIN sel s ON s.athlete_id = a.athlete_id AND s.run_type = t.run_type
GROUP BY a.athlete_id, t.run_type
