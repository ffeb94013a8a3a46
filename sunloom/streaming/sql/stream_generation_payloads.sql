-- uses: solar_values
SELECT grid_id, date_trunc('hour', reading_ts) AS hour_ts,
    if(avg(solar_production_mw) <= 22000, greatest(avg(solar_production_mw), 0), NULL) AS solar_production_mw,
    count(*) AS n_readings, max(fetched_at) AS last_fetched_at
FROM solar_values
GROUP BY ALL
