-- Stored activity ids present more than once.
SELECT CAST(id AS BIGINT) AS id, CAST(any_value(athlete_id) AS BIGINT) AS athlete_id,
       CAST(count(*) AS BIGINT) AS copies
FROM activities GROUP BY id HAVING count(*) >= 2
