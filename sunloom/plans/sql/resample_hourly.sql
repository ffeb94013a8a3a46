-- uses: dedup_auto
SELECT grid_id, region_name, date_trunc('hour', reading_ts) AS hour_ts,
    avg(solar_production_mw) AS solar_production_mw, avg(consumption_mw) AS consumption_mw, count(*) AS n_instants
FROM dedup_auto
GROUP BY ALL
