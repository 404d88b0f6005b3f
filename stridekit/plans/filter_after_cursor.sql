-- Payload rows starting strictly after the load cursor.
WITH p AS (SELECT id, landed_at, CASE WHEN regexp_full_match(start_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END AS start FROM raw_activities)
SELECT CAST(id AS BIGINT) AS id, landed_at, CAST(start AS TIMESTAMP) AS start FROM p
WHERE start IS NOT NULL AND ((SELECT max("timestamp") FROM run_log) IS NULL OR start > (SELECT max("timestamp") FROM run_log))
