-- The latest version of each payload id and its number of distinct versions.
WITH latest AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM raw_activities)
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY landed_at DESC, athlete_id DESC NULLS LAST, start_date_local DESC NULLS LAST, name DESC NULLS LAST, type DESC NULLS LAST, distance DESC NULLS LAST, elapsed_time DESC NULLS LAST, start_latlng DESC NULLS LAST, total_elevation_gain DESC NULLS LAST, average_speed DESC NULLS LAST, max_speed DESC NULLS LAST, average_heartrate DESC NULLS LAST, max_heartrate DESC NULLS LAST, average_cadence DESC NULLS LAST, kudos_count DESC NULLS LAST, suffer_score DESC NULLS LAST) = 1),
checked AS (SELECT *, CASE WHEN regexp_full_match(start_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END AS start_ts, CASE WHEN start_date_local IS NULL THEN 'missing_start'
            WHEN (CASE WHEN regexp_full_match(start_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END) IS NULL THEN 'bad_start'
            WHEN name IS NULL THEN 'missing_name'
            WHEN type IS NULL THEN 'missing_type' END AS reason FROM latest),
norm AS (SELECT id, athlete_id, start_ts AS "timestamp", name, type,
    coalesce(distance, 0) / 1000.0 AS distance, coalesce(elapsed_time, 0) AS "time",
    coalesce(start_latlng, []::DOUBLE[]) AS latlng,
    coalesce(total_elevation_gain, 0) AS elevation_gain,
    coalesce(average_speed, 0) * 3.6 AS average_speed, coalesce(max_speed, 0) * 3.6 AS max_speed,
    coalesce(average_heartrate, 0) AS average_hr, coalesce(max_heartrate, 0) AS max_hr,
    coalesce(average_cadence, 0) AS average_cadence, coalesce(kudos_count, 0) AS kudos,
    CASE WHEN suffer_score IS NULL OR suffer_score = 0 THEN 0
         ELSE CAST(round_even(suffer_score, 0) AS BIGINT) END AS suffer_score,
    landed_at FROM checked WHERE reason IS NULL)
SELECT CAST(id AS BIGINT) AS id, landed_at, name, CAST(kudos_count AS BIGINT) AS kudos_count,
       CAST(versions AS BIGINT) AS versions
FROM latest
