-- Stored activities with identical copies kept once.
SELECT DISTINCT CAST(id AS BIGINT) AS id, CAST(athlete_id AS BIGINT) AS athlete_id,
       CAST("timestamp" AS TIMESTAMP) AS "timestamp", distance, "time", elevation_gain,
       average_speed, max_speed, average_hr, max_hr, average_cadence, kudos, suffer_score,
       location, run_type, position, event_type, chip_time
FROM activities
