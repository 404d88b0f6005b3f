-- Payload rows set aside by a load, with the first failed requirement.
SELECT CAST(id AS BIGINT) AS id, landed_at, start_date_local, reason
FROM (SELECT *, CASE WHEN start_date_local IS NULL THEN 'missing_start'
            WHEN (CASE WHEN regexp_full_match(start_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END) IS NULL THEN 'bad_start'
            WHEN name IS NULL THEN 'missing_name'
            WHEN type IS NULL THEN 'missing_type' END AS reason FROM raw_activities)
WHERE reason IS NOT NULL
