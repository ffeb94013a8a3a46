-- uses: unified_hourly
SELECT grid_id, hour_ts::DATE AS utc_day, count(*) AS n_hours,
    count(solar_production_mw + ghi + dni + dhi + solar_production_mw_csv + consumption_mw) AS n_complete,
    sum(solar_production_mw) AS solar_mwh, sum(consumption_mw) AS consumption_mwh
FROM unified_hourly
GROUP BY ALL
