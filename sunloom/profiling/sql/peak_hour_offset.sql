-- uses: history_values
WITH medians AS (
    SELECT grid_id, measure, hour(hour_ts)::INT AS peak_hour, median(value) AS peak_median
    FROM history_values
    WHERE measure IN ('dni', 'solar_production_mw', 'solar_production_mw_csv')
    GROUP BY 1, 2, 3
    QUALIFY peak_median >= max(peak_median) OVER (PARTITION BY grid_id, measure) - 1e-9
), peaks AS (
    SELECT * FROM medians QUALIFY peak_hour = min(peak_hour) OVER (PARTITION BY grid_id, measure)
)
SELECT *,
    (peak_hour - max(peak_hour) FILTER (measure = 'solar_production_mw') OVER (PARTITION BY grid_id) + 36) % 24 - 12
        AS offset_hours
FROM peaks
