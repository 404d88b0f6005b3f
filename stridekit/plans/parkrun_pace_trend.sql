-- Each parkrun's chip pace against the mean of the five before it at the same location.
WITH acts AS (SELECT DISTINCT * FROM activities),
r AS (SELECT athlete_id, location, id, "timestamp",
             CASE WHEN distance <> 0 THEN chip_time / distance END AS chip_pace,
             row_number() OVER (PARTITION BY athlete_id, location ORDER BY "timestamp", id) AS n
      FROM acts WHERE event_type = 'PR')
SELECT CAST(a.athlete_id AS BIGINT) AS athlete_id, a.location, CAST(a.n AS INTEGER) AS n,
       CAST(a.id AS BIGINT) AS id, strftime(a."timestamp", '%Y-%m-%d') AS date,
       CAST(a.chip_pace AS DOUBLE) AS chip_pace,
       CAST(avg(b.chip_pace) AS DOUBLE) AS prev_mean_pace,
       CAST(count(b.id) AS BIGINT) AS n_previous,
       CAST(a.chip_pace - avg(b.chip_pace) AS DOUBLE) AS pace_change
FROM r a LEFT JOIN r b
  ON b.athlete_id = a.athlete_id AND b.location = a.location AND b.n BETWEEN a.n - 5 AND a.n - 1
GROUP BY a.athlete_id, a.location, a.n, a.id, a."timestamp", a.chip_pace
