-- The load cursor: the latest logged load time.
SELECT CAST(max("timestamp") AS TIMESTAMP) AS "cursor" FROM run_log
