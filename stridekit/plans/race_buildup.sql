WITH runs AS (
    SELECT DISTINCT athlete_id, id, timestamp, chip_time, distance, suffer_score, event_type FROM activities
), zone_rows AS (
    SELECT activity_id, zone_index, any_value(time) AS time FROM activity_zones
    WHERE zone_type = 'heartrate' AND zone_index BETWEEN 1 AND 5 GROUP BY activity_id, zone_index
), races AS (
    SELECT * FROM runs WHERE event_type IN ('PR', 'R')
), buildup AS (
    SELECT r.id AS race, b.* FROM races r
    JOIN runs b ON b.athlete_id = r.athlete_id AND b.timestamp < r.timestamp
        AND b.timestamp >= r.timestamp - to_hours(42 * 24)
), totals AS (
    SELECT race, count(*) AS n_runs, sum(distance) AS distance, max(distance) AS longest_run,
           sum(suffer_score) AS suffer_score
    FROM buildup GROUP BY race
), shares AS (
    SELECT race, sum(time) AS total, coalesce(sum(time) FILTER (zone_index = 1), 0) AS z1,
           coalesce(sum(time) FILTER (zone_index = 2), 0) AS z2, coalesce(sum(time) FILTER (zone_index = 3), 0) AS z3,
           coalesce(sum(time) FILTER (zone_index = 4), 0) AS z4, coalesce(sum(time) FILTER (zone_index = 5), 0) AS z5
    FROM buildup JOIN zone_rows ON activity_id = id GROUP BY race HAVING sum(time) <> 0
), previous AS (
    SELECT r.id AS race, max(b.timestamp) AS last FROM races r
    JOIN races b ON b.athlete_id = r.athlete_id AND b.timestamp < r.timestamp GROUP BY r.id
)
SELECT r.athlete_id, r.id, r.timestamp, r.chip_time, coalesce(n_runs, 0)::BIGINT AS n_runs,
       coalesce(t.distance, 0) AS distance, coalesce(longest_run, 0) AS longest_run,
       coalesce(t.suffer_score, 0)::BIGINT AS suffer_score,
       100 * z1 / total AS zone_1, 100 * z2 / total AS zone_2, 100 * z3 / total AS zone_3,
       100 * z4 / total AS zone_4, 100 * z5 / total AS zone_5,
       floor(epoch(r.timestamp - last) / 86400)::BIGINT AS days_since_race
FROM races r
LEFT JOIN totals t ON t.race = r.id LEFT JOIN shares s ON s.race = r.id LEFT JOIN previous p ON p.race = r.id
