-- Parkruns numbered per athlete and location in time order, ties by id.
WITH acts AS (SELECT DISTINCT * FROM activities),
r AS (SELECT * FROM acts WHERE event_type = 'PR'),
pairs AS (
  SELECT a.id, count(b.id) AS n_before, min(b.chip_time) AS prior
  FROM r a LEFT JOIN r b
    ON a.athlete_id = b.athlete_id AND a.location = b.location
   AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.id < a.id))
  GROUP BY a.id)
SELECT CAST(r.athlete_id AS BIGINT) AS athlete_id, r.location, CAST(r.id AS BIGINT) AS id,
       CAST(p.n_before + 1 AS INTEGER) AS n
FROM r JOIN pairs p ON p.id = r.id
