-- One row per bucket of each zone distribution, numbered from 1.
WITH r AS (SELECT DISTINCT ON (activity_id) activity_id, zones FROM raw_zones),
d AS (SELECT activity_id, unnest(zones) AS d FROM r),
b AS (
  SELECT activity_id, d.type AS zone_type, unnest(d.distribution_buckets) AS b,
         generate_subscripts(d.distribution_buckets, 1) AS idx
  FROM d)
SELECT CAST(activity_id AS BIGINT) AS activity_id, zone_type, CAST(idx AS INTEGER) AS zone_index,
       CAST(coalesce(round_even(b."time", 0), 0) AS BIGINT) AS "time"
FROM b
