-- uses: feed_hours
WITH limits (measure, source, ceiling) AS (
    VALUES ('solar_production_mw', 'generation', 22000),
        ('ghi', 'irradiance', 1400), ('dni', 'irradiance', 1000), ('dhi', 'irradiance', 600),
        ('solar_production_mw_csv', 'regional', 22000), ('consumption_mw', 'regional', 102000)
), cells AS (
    SELECT * FROM feed_hours UNPIVOT INCLUDE NULLS (
        value FOR measure IN (solar_production_mw, ghi, dni, dhi, solar_production_mw_csv, consumption_mw))
)
SELECT grid_id, measure, source, count(*) AS n_hours,
    count(*) FILTER (value < -1e-9) AS n_negative, count(*) FILTER (value > ceiling + 1e-9) AS n_above
FROM cells JOIN limits USING (measure)
WHERE CASE source WHEN 'generation' THEN has_generation WHEN 'irradiance' THEN has_irradiance ELSE has_regional END
GROUP BY ALL
