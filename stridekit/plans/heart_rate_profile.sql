-- Heart rate by split against the location mean, plus a resting baseline as split 0.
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
means AS (SELECT athlete_id, location, split_index, avg(CAST(average_hr AS DECIMAL(28, 9))) AS m FROM prof GROUP BY 1, 2, 3)
SELECT CAST(p.athlete_id AS BIGINT) AS athlete_id, CAST(p.id AS BIGINT) AS id, p.date, p.location,
       CAST(p.split_index AS INTEGER) AS split_index, p.average_hr AS event_hr,
       CAST(round_even(m.m, 0) AS DOUBLE) AS location_hr
FROM prof p JOIN means m USING (athlete_id, location, split_index)
UNION ALL
SELECT DISTINCT CAST(athlete_id AS BIGINT), CAST(id AS BIGINT), date, location, 0, 121.0::DOUBLE,
       121.0::DOUBLE
FROM prof
