-- The run log after a load at 2026-12-31 23:59:59.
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
    landed_at FROM checked WHERE reason IS NULL),
geo AS (SELECT DISTINCT ON (lat, lng) lat, lng, results FROM raw_geocodes),
locality AS (
  SELECT lat, lng,
         CASE WHEN len(list_filter(results[1].address_components,
                                   lambda c: c.types[1] = 'postal_town')) > 0
              THEN list_filter(results[1].address_components,
                               lambda c: c.types[1] = 'postal_town')[-1].short_name
              ELSE 'missing' END AS location
  FROM geo),
located AS (
  SELECT n.*, coalesce(l.location, 'missing') AS location
  FROM norm n LEFT JOIN locality l
    ON len(n.latlng) = 2 AND l.lat = n.latlng[1] AND l.lng = n.latlng[2]),
tagged AS (
  SELECT *, regexp_extract(name, '(?m)^.*(\(\p{Nd}?:?\p{Nd}{2}:\p{Nd}{2}[\s\x0b\x{85}\pZ]-[\s\x0b\x{85}\pZ]\p{Nd}+[\pL\pN_]+\))', 1) AS tag FROM located),
parts AS (
  SELECT *,
    CASE WHEN contains(name, 'Intervals') OR contains(name, 'Yasso') OR contains(name, 'Track') THEN 'I'
         WHEN contains(name, 'WU') OR contains(name, 'test') THEN 'WU'
         WHEN contains(name, 'WD') THEN 'WD'
         WHEN distance < 8 THEN 'S' WHEN distance < 16 THEN 'M' ELSE 'L' END AS run_type,
    coalesce(TRY_CAST(regexp_extract(tag, '^\(\p{Nd}?:?\p{Nd}{2}:\p{Nd}{2}[\s\x0b\x{85}\pZ]-[\s\x0b\x{85}\pZ](\p{Nd}+)[\pL\pN_]+\)$', 1) AS BIGINT), 0)
      AS position,
    coalesce(list_reduce(list_transform(
               string_split(regexp_extract(tag, '^\((\p{Nd}?:?\p{Nd}{2}:\p{Nd}{2})[\s\x0b\x{85}\pZ]-[\s\x0b\x{85}\pZ]\p{Nd}+[\pL\pN_]+\)$', 1), ':'),
               lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 60 + b), "time") AS chip_time
  FROM tagged),
enriched AS (
  SELECT athlete_id, id, type, "timestamp", distance, "time", elevation_gain, average_speed,
         max_speed, average_hr, max_hr, average_cadence, kudos, suffer_score, location, run_type,
         position,
         CASE WHEN contains(name, 'PR') AND run_type = 'S' THEN 'PR'
              WHEN position > 0 THEN 'R' ELSE 'W' END AS event_type,
         chip_time
  FROM parts),
runs AS (SELECT * FROM enriched WHERE type = 'Run'),
unstored AS (SELECT * FROM runs WHERE id NOT IN (SELECT id FROM activities)),
new_runs AS (
  SELECT * FROM unstored WHERE (SELECT max("timestamp") FROM run_log) IS NULL OR "timestamp" > (SELECT max("timestamp") FROM run_log))
SELECT CAST("timestamp" AS TIMESTAMP) AS "timestamp", CAST(activities_added AS BIGINT) AS activities_added
FROM run_log
UNION ALL
SELECT TIMESTAMP '2026-12-31 23:59:59', CAST(count(*) AS BIGINT) FROM new_runs HAVING count(*) > 0
