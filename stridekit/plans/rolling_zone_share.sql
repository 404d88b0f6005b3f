-- Each heart-rate zone's share of the heart-rate zone time of weeks w-5 ... w, in join form.
WITH acts AS (SELECT DISTINCT * FROM activities),
z AS (
  SELECT DISTINCT activity_id, zone_type, zone_index, "time" FROM activity_zones
  WHERE zone_type = 'heartrate' AND zone_index BETWEEN 1 AND 5),
wk AS (SELECT athlete_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM acts),
bounds AS (SELECT athlete_id, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
weeks AS (
  SELECT athlete_id, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week
  FROM bounds),
grid AS (SELECT w.*, zz.zone FROM weeks w, (SELECT unnest(range(1, 6)) AS zone) zz),
zt AS (
  SELECT a.athlete_id, CAST(date_trunc('week', a."timestamp") AS DATE) AS week,
         z.zone_index AS zone, sum(z."time") AS t
  FROM z JOIN acts a ON a.id = z.activity_id GROUP BY 1, 2, 3),
cells AS (
  SELECT g.athlete_id, g.lo, g.week, g.zone, coalesce(zt.t, 0) AS t
  FROM grid g LEFT JOIN zt ON zt.athlete_id = g.athlete_id AND zt.week = g.week AND zt.zone = g.zone),
span AS (
  SELECT a.athlete_id, a.week, a.zone, any_value(a.t) AS t, any_value(a.lo) AS lo,
         sum(b.t) AS zone_span
  FROM cells a JOIN cells b
    ON a.athlete_id = b.athlete_id AND a.zone = b.zone
   AND b.week >= a.week - 35 AND b.week <= a.week
  GROUP BY 1, 2, 3),
tot AS (SELECT athlete_id, week, sum(zone_span) AS all_span FROM span GROUP BY 1, 2)
SELECT CAST(s.athlete_id AS BIGINT) AS athlete_id, s.week, CAST(s.zone AS INTEGER) AS zone,
       CAST(s.t AS BIGINT) AS "time",
       CAST(round(CAST(CAST(s.zone_span AS DOUBLE) * 100.0 / CAST(nullif(tot.all_span, 0) AS DOUBLE) AS DECIMAL(28, 9)), 1) AS DOUBLE) AS moving_percentage
FROM span s JOIN tot USING (athlete_id, week)
WHERE s.week >= s.lo + 42 AND (year(s.week) > 2018 OR weekofyear(s.week) = 1)
