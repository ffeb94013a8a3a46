-- Cleaned hourly totals per grid from the regional exports.
-- uses: load_regional_csv
WITH instants AS (
    SELECT grid_id, region_name, measure, reading_ts, avg(value) AS value
    FROM load_regional_csv UNPIVOT INCLUDE NULLS (value FOR measure IN (solar_production_mw, consumption_mw))
    WHERE region_name IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT grid_id, region_name, measure, floor(epoch(reading_ts) / 3600)::BIGINT AS t, avg(value) AS value
    FROM instants
    GROUP BY ALL
), calendar AS (
    SELECT grid_id, region_name, measure, unnest(generate_series(min(t), max(t))) AS t
    FROM hours
    GROUP BY grid_id, region_name, measure
), filled AS (
    SELECT *, if(value IS NULL, NULL, {'t': t, 'v': value}) AS known,
        max(known) OVER (PARTITION BY grid_id, region_name, measure ORDER BY t) AS a,
        min(known) OVER (PARTITION BY grid_id, region_name, measure ORDER BY t DESC) AS b,
        coalesce(value, a['v'] + (b['v'] - a['v']) * (t - a['t']) / (b['t'] - a['t']), a['v'], 0) AS v
    FROM calendar LEFT JOIN hours USING (grid_id, region_name, measure, t)
), totals AS (
    SELECT grid_id, epoch_ms(t * 3600000) AS hour_ts,
        sum(v) FILTER (measure = 'solar_production_mw') AS solar,
        sum(v) FILTER (measure = 'consumption_mw') AS consumption
    FROM filled
    GROUP BY ALL
)
SELECT grid_id, hour_ts,
    if(solar <= 22000, greatest(solar, 0), NULL) AS solar_production_mw_csv,
    if(consumption <= 102000, greatest(consumption, 0), NULL) AS consumption_mw
FROM totals
