WITH cache AS (
    SELECT lat, lng, any_value(coalesce(list_filter(results[1].address_components,
        lambda c: c.types[1] = 'postal_town')[-1].short_name, 'missing')) AS location
    FROM raw_geocodes GROUP BY lat, lng
), starts AS (
    SELECT start_latlng[1] AS lat, start_latlng[2] AS lng, count(DISTINCT id) AS n_activities
    FROM raw_activities WHERE len(start_latlng) = 2 AND start_latlng[1] IS NOT NULL AND start_latlng[2] IS NOT NULL
    GROUP BY ALL
), unplaced AS (
    SELECT s.* FROM starts s LEFT JOIN cache c USING (lat, lng)
    WHERE coalesce(c.location, 'missing') = 'missing' AND s.lat BETWEEN -90 AND 90 AND s.lng BETWEEN -180 AND 180
), pairs AS (
    SELECT u.*, c.location, round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(c.lat - u.lat) / 2), 2)
        + cos(radians(u.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - u.lng) / 2), 2)))))::BIGINT AS distance_m
    FROM unplaced u, cache c
    WHERE c.location <> 'missing' AND c.lat BETWEEN -90 AND 90 AND c.lng BETWEEN -180 AND 180
)
SELECT lat, lng, n_activities, location, distance_m FROM pairs
QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY distance_m, encode(location)) = 1
