WITH readings AS (
    SELECT grid_id, 'generation' AS source, reading_id, if(production_type = 'SOLAR', reading_ts, NULL) AS usable_ts
    FROM generation_readings
    UNION ALL
    SELECT grid_id, 'irradiance', reading_id, reading_ts FROM irradiance_readings
    UNION ALL
    SELECT grid_id, 'regional', reading_id, if(region_name IS NULL, NULL, reading_ts) FROM regional_readings
), expected AS (
    SELECT DISTINCT grid_id, unnest(['generation', 'irradiance', 'regional']) AS source FROM readings
)
SELECT grid_id, source,
    CASE WHEN count(reading_id) = 0 THEN 'absent' WHEN count(usable_ts) = 0 THEN 'unusable' ELSE 'ok' END AS status,
    count(reading_id) AS n_rows, count(usable_ts) AS n_usable,
    timezone('UTC', min(usable_ts)) AS first_ts, timezone('UTC', max(usable_ts)) AS last_ts
FROM expected LEFT JOIN readings USING (grid_id, source)
GROUP BY ALL
