-- One row per complete lap of each lap response, in stored units.
WITH r AS (SELECT DISTINCT ON (activity_id) activity_id, laps FROM raw_laps),
l AS (SELECT activity_id, unnest(laps) AS lap FROM r)
SELECT CAST(activity_id AS BIGINT) AS activity_id, CAST(lap.split AS INTEGER) AS split_index,
       CAST(lap.distance / 1000.0 AS DOUBLE) AS distance, CAST(lap.elapsed_time AS BIGINT) AS "time",
       CAST(coalesce(lap.total_elevation_gain, 0) AS DOUBLE) AS elevation_gain,
       CAST(coalesce(lap.average_speed, 0) * 3.6 AS DOUBLE) AS average_speed,
       CAST(coalesce(lap.max_speed, 0) * 3.6 AS DOUBLE) AS max_speed,
       CAST(coalesce(lap.average_heartrate, 0) AS DOUBLE) AS average_hr,
       CAST(coalesce(lap.max_heartrate, 0) AS DOUBLE) AS max_hr,
       CAST(coalesce(lap.average_cadence, 0) AS DOUBLE) AS average_cadence
FROM l
WHERE lap.split IS NOT NULL AND lap.distance IS NOT NULL AND lap.elapsed_time IS NOT NULL
