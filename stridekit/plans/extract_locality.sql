-- Postal town of each geocoded coordinate.
WITH geo AS (SELECT DISTINCT ON (lat, lng) lat, lng, results FROM raw_geocodes),
locality AS (
  SELECT lat, lng,
         CASE WHEN len(list_filter(results[1].address_components,
                                   lambda c: c.types[1] = 'postal_town')) > 0
              THEN list_filter(results[1].address_components,
                               lambda c: c.types[1] = 'postal_town')[-1].short_name
              ELSE 'missing' END AS location
  FROM geo)
SELECT lat, lng, location FROM locality
