-- Podium class of each stored parkrun.
SELECT DISTINCT CAST(id AS BIGINT) AS id, CAST(athlete_id AS BIGINT) AS athlete_id,
       CAST(position AS BIGINT) AS position,
       CASE WHEN position = 1 THEN '1st' WHEN position = 2 THEN '2nd' WHEN position = 3 THEN '3rd'
            WHEN position >= 4 THEN 'Other' END AS podium
FROM activities WHERE event_type = 'PR'
