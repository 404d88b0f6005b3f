-- Valid payload rows in stored units; rows missing required fields are left out.
WITH checked AS (SELECT *, CASE WHEN regexp_full_match(start_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END AS start_ts, CASE WHEN start_date_local IS NULL THEN 'missing_start'
            WHEN (CASE WHEN regexp_full_match(start_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END) IS NULL THEN 'bad_start'
            WHEN name IS NULL THEN 'missing_name'
            WHEN type IS NULL THEN 'missing_type' END AS reason FROM raw_activities)
SELECT CAST(id AS BIGINT) AS id, CAST(athlete_id AS BIGINT) AS athlete_id,
       CAST(start_ts AS TIMESTAMP) AS "timestamp", name, type,
       CAST(coalesce(distance, 0) / 1000.0 AS DOUBLE) AS distance,
       CAST(coalesce(elapsed_time, 0) AS BIGINT) AS "time",
       coalesce(start_latlng, []::DOUBLE[]) AS latlng,
       CAST(coalesce(total_elevation_gain, 0) AS DOUBLE) AS elevation_gain,
       CAST(coalesce(average_speed, 0) * 3.6 AS DOUBLE) AS average_speed,
       CAST(coalesce(max_speed, 0) * 3.6 AS DOUBLE) AS max_speed,
       CAST(coalesce(average_heartrate, 0) AS DOUBLE) AS average_hr,
       CAST(coalesce(max_heartrate, 0) AS DOUBLE) AS max_hr,
       CAST(coalesce(average_cadence, 0) AS DOUBLE) AS average_cadence,
       CAST(coalesce(kudos_count, 0) AS BIGINT) AS kudos,
       CAST(CASE WHEN suffer_score IS NULL OR suffer_score = 0 THEN 0
                 ELSE round_even(suffer_score, 0) END AS BIGINT) AS suffer_score,
       landed_at
FROM checked WHERE reason IS NULL
