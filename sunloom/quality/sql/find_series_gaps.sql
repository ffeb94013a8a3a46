-- uses: interpolate_time
WITH hours AS (
    SELECT grid_id, region_name, hour_ts, solar_production_mw IS NOT NULL AND NOT solar_filled AS is_known,
        count(*) FILTER (is_known) OVER (PARTITION BY grid_id, region_name ORDER BY hour_ts) AS n_before,
        count(*) FILTER (is_known) OVER (PARTITION BY grid_id, region_name) AS n_known
    FROM interpolate_time
)
SELECT grid_id, region_name, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS n_hours,
    CASE WHEN n_known = 0 THEN 'whole'
        WHEN n_before = 0 THEN 'leading'
        WHEN n_before = n_known THEN 'trailing'
        ELSE 'inner' END AS kind
FROM hours
WHERE NOT is_known
GROUP BY grid_id, region_name, n_before, n_known
