-- The uncleaned hourly series of the three feeds, side by side.
-- uses: generation_feed, site_mean, national_sum
WITH generation AS (
    SELECT grid_id, date_trunc('hour', reading_ts) AS hour_ts, avg(production_mw) AS solar_production_mw
    FROM generation_feed
    WHERE production_type = 'SOLAR' AND reading_ts IS NOT NULL
    GROUP BY ALL
), irradiance AS (
    SELECT grid_id, date_trunc('hour', reading_ts) AS hour_ts, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi
    FROM site_mean
    GROUP BY ALL
)
SELECT * EXCLUDE (n_regions),
    generation.grid_id IS NOT NULL AS has_generation,
    irradiance.grid_id IS NOT NULL AS has_irradiance,
    national_sum.grid_id IS NOT NULL AS has_regional
FROM generation
FULL JOIN irradiance USING (grid_id, hour_ts)
FULL JOIN national_sum USING (grid_id, hour_ts)
