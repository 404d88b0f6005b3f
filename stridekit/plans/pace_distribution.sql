-- Gaussian kernel density (bandwidth 5) of split pace on the grid 180 ... 255 s/km.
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
grid AS (SELECT unnest(range(180, 256)) AS pace)
SELECT CAST(p.athlete_id AS BIGINT) AS athlete_id, p.location,
       CAST(p.split_index AS INTEGER) AS split_index, CAST(g.pace AS INTEGER) AS pace,
       CAST(avg(exp(-((g.pace - p.split_time) * (g.pace - p.split_time)) / 50.0)
                / (5.0 * sqrt(2 * pi()))) AS DOUBLE) AS density
FROM prof p, grid g
WHERE p.split_time IS NOT NULL
GROUP BY 1, 2, 3, 4
