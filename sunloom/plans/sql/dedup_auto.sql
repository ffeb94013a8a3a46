-- uses: regional_feed
SELECT grid_id, region_name, reading_ts,
    avg(solar_production_mw) AS solar_production_mw,
    avg(consumption_mw) AS consumption_mw,
    first(data_status ORDER BY reading_id) FILTER (data_status IS NOT NULL) AS data_status,
    first(received_at ORDER BY reading_id) AS received_at
FROM regional_feed
GROUP BY ALL
