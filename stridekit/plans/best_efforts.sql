-- Fastest time over k consecutive full splits of one run, per athlete and k, in join form.
WITH acts AS (SELECT DISTINCT * FROM activities),
sp AS (SELECT DISTINCT activity_id, split_index, distance, "time" FROM activity_splits
       WHERE distance >= 0.95),
ks AS (SELECT unnest([1, 5, 10, 21]) AS km),
efforts AS (
  SELECT a.activity_id, a.split_index, ks.km, sum(b."time") AS t, sum(b.distance) AS d,
         count(*) AS n
  FROM sp a CROSS JOIN ks
  JOIN sp b ON b.activity_id = a.activity_id
   AND b.split_index BETWEEN a.split_index AND a.split_index + ks.km - 1
  GROUP BY a.activity_id, a.split_index, ks.km),
ranked AS (
  SELECT r.athlete_id, e.km, e.t, e.d, r.id, strftime(r."timestamp", '%Y-%m-%d') AS date,
         e.split_index,
         row_number() OVER (PARTITION BY r.athlete_id, e.km
                            ORDER BY e.t, strftime(r."timestamp", '%Y-%m-%d'), r.id, e.split_index) AS rn
  FROM efforts e JOIN acts r ON r.id = e.activity_id
  WHERE e.n = e.km)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, CAST(km AS INTEGER) AS km,
       CAST(t AS BIGINT) AS best_time, CAST(d AS DOUBLE) AS distance,
       CASE WHEN d <> 0 THEN CAST(t AS DOUBLE) / d END AS pace, CAST(id AS BIGINT) AS id, date,
       CAST(split_index AS INTEGER) AS start_split
FROM ranked WHERE rn = 1
