-- Each parkrun's margin against the previous best at its location, from a pairwise join.
WITH acts AS (SELECT DISTINCT * FROM activities),
r AS (SELECT * FROM acts WHERE event_type = 'PR' AND CAST("timestamp" AS DATE) <> DATE '2019-11-09'),
pairs AS (
  SELECT a.id, count(b.id) AS n_before, min(b.chip_time) AS prior
  FROM r a LEFT JOIN r b
    ON a.athlete_id = b.athlete_id AND a.location = b.location
   AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.id < a.id))
  GROUP BY a.id)
SELECT CAST(r.athlete_id AS BIGINT) AS athlete_id, r.location,
       CAST(p.n_before + 1 AS INTEGER) AS n, CAST(r.id AS BIGINT) AS id,
       strftime(r."timestamp", '%Y-%m-%d') AS date,
       printf('%d:%02d', r.chip_time // 60, r.chip_time % 60) AS chip_time,
       CAST(r.position AS BIGINT) AS position,
       CAST(coalesce(p.prior, r.chip_time) - r.chip_time AS BIGINT) AS time_diff
FROM r JOIN pairs p ON p.id = r.id
