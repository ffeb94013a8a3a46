-- uses: resample_hourly
WITH ratios AS (
    SELECT grid_id, region_name, consumption_mw / sum(consumption_mw) OVER rest AS ratio
    FROM resample_hourly
    WHERE consumption_mw > 1e-6
    WINDOW rest AS (
        PARTITION BY grid_id, hour_ts ORDER BY region_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER rest >= 2
)
SELECT grid_id, region_name, count(*) AS n_hours, median(ratio) AS median_ratio,
    median(ratio) BETWEEN 0.95 AND 1.05 AS is_suspect
FROM ratios
GROUP BY ALL
