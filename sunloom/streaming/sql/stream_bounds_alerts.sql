-- uses: irradiance_feed
SELECT DISTINCT reading_id, measure, if(observed < 0, 'negative', 'above_ceiling') AS kind, observed,
    cells.grid_id, park_id, reading_ts, latitude, longitude
FROM (SELECT * FROM irradiance_feed UNPIVOT (observed FOR measure IN (ghi, dni, dhi))) AS cells
LEFT JOIN solar_parks USING (park_id)
WHERE observed NOT BETWEEN 0 AND CASE measure WHEN 'ghi' THEN 1400 WHEN 'dni' THEN 1000 ELSE 600 END
