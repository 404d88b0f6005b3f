-- Pace and pace zone of each stored split (edges 298, 256, 230, 215, 202 s/km).
WITH p AS (
  SELECT DISTINCT activity_id, split_index, 3600.0 / nullif(average_speed, 0) AS pace
  FROM activity_splits)
SELECT CAST(activity_id AS BIGINT) AS activity_id, CAST(split_index AS INTEGER) AS split_index,
       CAST(pace AS DOUBLE) AS pace,
       CASE WHEN pace IS NULL THEN NULL WHEN pace >= 298 THEN 1 WHEN pace >= 256 THEN 2
            WHEN pace >= 230 THEN 3 WHEN pace >= 215 THEN 4 WHEN pace >= 202 THEN 5
            ELSE 6 END AS pace_zone
FROM p
