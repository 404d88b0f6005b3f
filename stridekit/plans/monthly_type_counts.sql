-- Runs per athlete, month and run type, for the combinations that occur.
SELECT CAST(athlete_id AS BIGINT) AS athlete_id,
       CAST(date_trunc('month', "timestamp") AS DATE) AS month, run_type,
       CAST(count(*) AS BIGINT) AS n_runs
FROM (SELECT DISTINCT * FROM activities)
GROUP BY 1, 2, 3
