-- Fastest parkrun chip time per athlete, year and location, as M:SS.
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, CAST(year("timestamp") AS INTEGER) AS year,
       location, printf('%d:%02d', min(chip_time) // 60, min(chip_time) % 60) AS best_time
FROM activities WHERE event_type = 'PR'
GROUP BY 1, 2, 3
