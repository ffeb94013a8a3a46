-- uses: clean_physical_bounds
SELECT grid_id, period_label, count(*) AS n_hours, sum(solar_production_mw) AS solar_mwh,
    sum(consumption_mw) AS consumption_mwh, max(solar_production_mw) AS peak_solar_mw,
    solar_mwh / nullif(consumption_mwh, 0) AS solar_share
FROM (
    SELECT *, unnest([strftime(hour_ts, '%Y-%m-%d'), strftime(hour_ts, '%Y-%m'), 'all']) AS period_label
    FROM clean_physical_bounds)
WHERE solar_production_mw IS NOT NULL AND consumption_mw IS NOT NULL
GROUP BY grid_id, period_label
