-- uses: history
WITH memberships AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, hour_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM history
    WHERE solar_production_mw IS NOT NULL AND solar_production_mw_csv IS NOT NULL
)
SELECT grid_id, window_start, count(*) AS n_hours, sum(solar_production_mw) AS national_mwh,
    sum(solar_production_mw_csv) AS regional_mwh,
    if(national_mwh > 1e-6, regional_mwh / national_mwh, NULL) AS ratio,
    (ratio > 2 OR ratio < 0.5) IS TRUE AS is_alert
FROM memberships
GROUP BY grid_id, window_start
