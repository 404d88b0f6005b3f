WITH runs AS (
    SELECT DISTINCT athlete_id, year(timestamp)::INT AS year, id, timestamp::DATE AS day, distance, elevation_gain, location
    FROM activities
), islands AS (
    SELECT athlete_id, year, day - dense_rank() OVER (PARTITION BY athlete_id, year ORDER BY day)::INT AS island, day
    FROM runs
), streaks AS (
    SELECT athlete_id, year, max(n) AS longest_streak FROM (
        SELECT athlete_id, year, count(DISTINCT day) AS n FROM islands GROUP BY athlete_id, year, island)
    GROUP BY athlete_id, year
), places AS (
    SELECT athlete_id, year, location, row_number() OVER (
        PARTITION BY athlete_id, year ORDER BY count(*) DESC, encode(location)) AS r
    FROM runs WHERE location <> 'missing' GROUP BY athlete_id, year, location
), longest AS (
    SELECT athlete_id, year, id, row_number() OVER (PARTITION BY athlete_id, year ORDER BY distance DESC, id) AS r FROM runs
)
SELECT athlete_id, year, count(*) AS n_runs, sum(distance) AS distance, sum(elevation_gain) AS elevation_gain,
       count(DISTINCT day) AS active_days, any_value(longest_streak) AS longest_streak,
       any_value(l.id) AS longest_run_id, any_value(p.location) AS top_location
FROM runs
JOIN streaks USING (athlete_id, year)
JOIN (SELECT * FROM longest WHERE r = 1) l USING (athlete_id, year)
LEFT JOIN (SELECT * FROM places WHERE r = 1) p USING (athlete_id, year)
GROUP BY athlete_id, year
