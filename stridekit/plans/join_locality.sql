-- Postal town attached to every payload row from its start coordinate.
WITH geo AS (SELECT DISTINCT ON (lat, lng) lat, lng, results FROM raw_geocodes),
locality AS (
  SELECT lat, lng,
         CASE WHEN len(list_filter(results[1].address_components,
                                   lambda c: c.types[1] = 'postal_town')) > 0
              THEN list_filter(results[1].address_components,
                               lambda c: c.types[1] = 'postal_town')[-1].short_name
              ELSE 'missing' END AS location
  FROM geo)
SELECT CAST(a.id AS BIGINT) AS id, a.landed_at, coalesce(l.location, 'missing') AS location
FROM raw_activities a LEFT JOIN locality l
  ON len(a.start_latlng) = 2 AND l.lat = a.start_latlng[1] AND l.lng = a.start_latlng[2]
