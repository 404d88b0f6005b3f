-- Mean split pace and heart rate over each parkrun's first five splits.
WITH acts AS (SELECT DISTINCT * FROM activities),
sp AS (SELECT DISTINCT activity_id, split_index, average_speed, average_hr FROM activity_splits),
prof AS (
  SELECT a.athlete_id, a.id, strftime(a."timestamp", '%Y-%m-%d') AS date, a.location,
         s.split_index,
         CAST(round_even(3600.0 / nullif(s.average_speed, 0), 0) AS INTEGER) AS split_time,
         s.average_hr
  FROM acts a JOIN sp s ON s.activity_id = a.id
  WHERE a.event_type = 'PR' AND s.split_index <= 5
    AND CAST(a."timestamp" AS DATE) <> DATE '2019-11-09')
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, CAST(id AS BIGINT) AS id, date, location,
       CAST(count(*) AS BIGINT) AS n_splits, CAST(avg(split_time) AS DOUBLE) AS mean_split_time,
       CAST(avg(average_hr) AS DOUBLE) AS mean_hr
FROM prof GROUP BY athlete_id, id, date, location
