-- Heart-rate zone seconds per athlete, month and run type, with each zone's share.
WITH acts AS (SELECT DISTINCT * FROM activities),
z AS (SELECT DISTINCT activity_id, zone_index, "time" FROM activity_zones
      WHERE zone_type = 'heartrate' AND zone_index BETWEEN 1 AND 5),
per AS (SELECT a.athlete_id, CAST(date_trunc('month', a."timestamp") AS DATE) AS month,
               a.run_type, z.zone_index AS zone, z."time"
        FROM acts a JOIN z ON z.activity_id = a.id),
groups AS (SELECT DISTINCT athlete_id, month, run_type FROM per),
grid AS (SELECT g.athlete_id, g.month, g.run_type, t.zone FROM groups g, range(1, 6) t(zone)),
sums AS (SELECT athlete_id, month, run_type, zone, sum("time") AS seconds
         FROM per GROUP BY athlete_id, month, run_type, zone),
cells AS (SELECT g.athlete_id, g.month, g.run_type, g.zone, coalesce(s.seconds, 0) AS seconds
          FROM grid g LEFT JOIN sums s
            ON s.athlete_id = g.athlete_id AND s.month = g.month AND s.run_type = g.run_type
           AND s.zone = g.zone)
SELECT CAST(athlete_id AS BIGINT) AS athlete_id, month, run_type, CAST(zone AS INTEGER) AS zone,
       CAST(seconds AS BIGINT) AS seconds,
       CASE WHEN sum(seconds) OVER w = 0 THEN NULL
            ELSE CAST(seconds AS DOUBLE) * 100 / CAST(sum(seconds) OVER w AS DOUBLE) END AS share
FROM cells
WINDOW w AS (PARTITION BY athlete_id, month, run_type)
