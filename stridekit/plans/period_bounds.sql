-- First and last activity week and month of each athlete.
SELECT CAST(athlete_id AS BIGINT) AS athlete_id,
       CAST(date_trunc('week', min("timestamp")) AS DATE) AS first_week,
       CAST(date_trunc('week', max("timestamp")) AS DATE) AS last_week,
       CAST(date_trunc('month', min("timestamp")) AS DATE) AS first_month,
       CAST(date_trunc('month', max("timestamp")) AS DATE) AS last_month
FROM activities GROUP BY athlete_id
