-- The stored hourly table with plain UTC times, and null for non-finite values.
SELECT * REPLACE (
    timezone('UTC', hour_ts) AS hour_ts,
    if(isfinite(solar_production_mw), solar_production_mw, NULL) AS solar_production_mw,
    if(isfinite(ghi), ghi, NULL) AS ghi,
    if(isfinite(dni), dni, NULL) AS dni,
    if(isfinite(dhi), dhi, NULL) AS dhi,
    if(isfinite(solar_production_mw_csv), solar_production_mw_csv, NULL) AS solar_production_mw_csv,
    if(isfinite(consumption_mw), consumption_mw, NULL) AS consumption_mw)
FROM hourly_history
