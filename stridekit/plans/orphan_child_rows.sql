-- Stored split and zone rows without a stored parent activity.
SELECT 'splits' AS source, CAST(activity_id AS BIGINT) AS activity_id,
       CAST(count(DISTINCT split_index) AS BIGINT) AS n_rows
FROM activity_splits WHERE activity_id NOT IN (SELECT id FROM activities) GROUP BY activity_id
UNION ALL
SELECT 'zones', CAST(activity_id AS BIGINT), CAST(count(DISTINCT (zone_type, zone_index)) AS BIGINT)
FROM activity_zones WHERE activity_id NOT IN (SELECT id FROM activities) GROUP BY activity_id
