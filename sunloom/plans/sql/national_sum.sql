-- uses: interpolate_time
SELECT grid_id, hour_ts, coalesce(sum(solar_production_mw), 0) AS solar_production_mw_csv,
    coalesce(sum(consumption_mw), 0) AS consumption_mw, count(*) AS n_regions
FROM interpolate_time
GROUP BY ALL
