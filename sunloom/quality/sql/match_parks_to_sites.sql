-- uses: site_values
WITH sites AS (
    SELECT DISTINCT grid_id, latitude AS site_latitude, longitude AS site_longitude FROM site_values
), placed AS (
    SELECT * FROM solar_parks WHERE isfinite(latitude) AND isfinite(longitude)
), distances AS (
    SELECT park_id, site_latitude, site_longitude,
        sin(radians(site_latitude - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(site_latitude))
            * sin(radians(site_longitude - longitude) / 2) ^ 2 AS haversine,
        2 * 6371 * asin(sqrt(if(haversine > 1, 1, abs(haversine)))) AS distance_km
    FROM placed JOIN sites USING (grid_id)
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY park_id) + 1e-6
), nearest AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY park_id ORDER BY site_latitude, site_longitude) = 1
)
SELECT park_id, grid_id, site_latitude, site_longitude, distance_km
FROM solar_parks LEFT JOIN nearest USING (park_id)
