-- Cumulative heart-rate zone seconds per zone and over all zones, on the week x zone grid.
WITH acts AS (SELECT DISTINCT * FROM activities),
z AS (
  SELECT DISTINCT activity_id, zone_type, zone_index, "time" FROM activity_zones
  WHERE zone_type = 'heartrate' AND zone_index BETWEEN 1 AND 5),
wk AS (SELECT athlete_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM acts),
bounds AS (SELECT athlete_id, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
weeks AS (
  SELECT athlete_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds),
grid AS (SELECT w.*, zz.zone FROM weeks w, (SELECT unnest(range(1, 6)) AS zone) zz),
zt AS (
  SELECT a.athlete_id, CAST(date_trunc('week', a."timestamp") AS DATE) AS week,
         z.zone_index AS zone, sum(z."time") AS t
  FROM z JOIN acts a ON a.id = z.activity_id GROUP BY 1, 2, 3),
cells AS (
  SELECT g.athlete_id, g.week, g.zone, coalesce(zt.t, 0) AS t
  FROM grid g LEFT JOIN zt ON zt.athlete_id = g.athlete_id AND zt.week = g.week AND zt.zone = g.zone)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, week, CAST(zone AS INTEGER) AS zone,
       CAST(t AS BIGINT) AS "time",
       CAST(sum(t) OVER (PARTITION BY athlete_id, zone ORDER BY week) AS BIGINT) AS zone_cum,
       CAST(sum(t) OVER (PARTITION BY athlete_id ORDER BY week) AS BIGINT) AS all_cum
FROM cells
