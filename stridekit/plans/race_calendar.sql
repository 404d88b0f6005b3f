-- Parkrun dates per athlete and location after 2018, with the latest date flagged.
WITH r AS (
  SELECT DISTINCT * FROM activities
  WHERE event_type = 'PR' AND CAST("timestamp" AS DATE) <> DATE '2019-11-09'
    AND year("timestamp") > 2018)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, location, CAST(id AS BIGINT) AS id,
       strftime("timestamp", '%Y-%m-%d') AS date,
       CAST("timestamp" AS DATE) = max(CAST("timestamp" AS DATE))
         OVER (PARTITION BY athlete_id, location) AS is_latest
FROM r
