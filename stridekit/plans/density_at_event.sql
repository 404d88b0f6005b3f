-- Density of each parkrun split's pace within its location and split.
WITH acts AS (SELECT DISTINCT * FROM activities),
sp AS (SELECT DISTINCT activity_id, split_index, average_speed, average_hr FROM activity_splits),
prof AS (
  SELECT a.athlete_id, a.id, strftime(a."timestamp", '%Y-%m-%d') AS date, a.location,
         s.split_index,
         CAST(round_even(3600.0 / nullif(s.average_speed, 0), 0) AS INTEGER) AS split_time,
         s.average_hr
  FROM acts a JOIN sp s ON s.activity_id = a.id
  WHERE a.event_type = 'PR' AND s.split_index <= 5
    AND CAST(a."timestamp" AS DATE) <> DATE '2019-11-09'),
samples AS (SELECT athlete_id, location, split_index, split_time FROM prof WHERE split_time IS NOT NULL)
SELECT CAST(p.athlete_id AS BIGINT) AS athlete_id, CAST(p.id AS BIGINT) AS id, p.location,
       CAST(p.split_index AS INTEGER) AS split_index, p.split_time,
       CASE WHEN p.split_time BETWEEN 180 AND 255 THEN
         CAST((SELECT avg(exp(-((p.split_time - s.split_time) * (p.split_time - s.split_time)) / 50.0)
                          / (5.0 * sqrt(2 * pi())))
               FROM samples s
               WHERE s.athlete_id = p.athlete_id AND s.location = p.location
                 AND s.split_index = p.split_index) AS DOUBLE)
       END AS density
FROM prof p
