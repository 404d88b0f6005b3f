-- Zone seconds per athlete, week, zone type and index, from zone rows of stored activities.
WITH acts AS (SELECT DISTINCT * FROM activities),
z AS (SELECT DISTINCT activity_id, zone_type, zone_index, "time" FROM activity_zones)
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id,
       CAST(date_trunc('week', a."timestamp") AS DATE) AS week,
       z.zone_type, CAST(z.zone_index AS INTEGER) AS zone_index,
       CAST(sum(z."time") AS BIGINT) AS seconds
FROM z JOIN acts a ON a.id = z.activity_id
GROUP BY 1, 2, 3, 4
