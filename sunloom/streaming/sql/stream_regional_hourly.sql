-- uses: regional_feed
WITH instants AS (
    SELECT grid_id, region_name, reading_ts, avg(solar_production_mw) AS solar, avg(consumption_mw) AS consumption,
        count(*) AS n
    FROM regional_feed
    WHERE received_at BETWEEN reading_ts AND reading_ts + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT grid_id, region_name, date_trunc('hour', reading_ts) AS hour_ts, avg(solar) AS solar_production_mw,
    avg(consumption) AS consumption_mw, sum(n)::BIGINT AS n_rows
FROM instants
GROUP BY ALL
