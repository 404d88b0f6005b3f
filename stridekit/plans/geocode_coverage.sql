-- Start coordinates of landed payloads and whether the geocoder cache covers them.
WITH geo AS (SELECT DISTINCT ON (lat, lng) lat, lng, results FROM raw_geocodes),
locality AS (
  SELECT lat, lng,
         CASE WHEN len(list_filter(results[1].address_components,
                                   lambda c: c.types[1] = 'postal_town')) > 0
              THEN list_filter(results[1].address_components,
                               lambda c: c.types[1] = 'postal_town')[-1].short_name
              ELSE 'missing' END AS location
  FROM geo),
c AS (
  SELECT start_latlng[1] AS lat, start_latlng[2] AS lng, count(DISTINCT id) AS n
  FROM raw_activities
  WHERE len(start_latlng) = 2 AND start_latlng[1] IS NOT NULL AND start_latlng[2] IS NOT NULL
  GROUP BY 1, 2)
SELECT c.lat, c.lng, CAST(c.n AS BIGINT) AS n_activities, l.lat IS NOT NULL AS geocoded,
       coalesce(l.location, 'missing') AS location
FROM c LEFT JOIN locality l ON l.lat = c.lat AND l.lng = c.lng
