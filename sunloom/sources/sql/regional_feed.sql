-- The regional readings that have a region and a time, in plain UTC and with null for non-finite values.
SELECT * REPLACE (
    timezone('UTC', reading_ts) AS reading_ts,
    timezone('UTC', received_at) AS received_at,
    if(isfinite(solar_production_mw), solar_production_mw, NULL) AS solar_production_mw,
    if(isfinite(consumption_mw), consumption_mw, NULL) AS consumption_mw)
FROM regional_readings
WHERE region_name IS NOT NULL AND reading_ts IS NOT NULL
