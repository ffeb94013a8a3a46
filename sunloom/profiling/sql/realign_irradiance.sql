-- uses: irradiance_lag_correlation
WITH lags AS (
    SELECT grid_id, coalesce(max(lag_hours) FILTER (is_best), 0) AS lag_hours
    FROM irradiance_lag_correlation
    GROUP BY grid_id
)
SELECT own.grid_id, own.hour_ts, lag_hours, own.solar_production_mw, later.ghi, later.dni, later.dhi,
    own.solar_production_mw_csv, own.consumption_mw
FROM history AS own
JOIN lags USING (grid_id)
LEFT JOIN history AS later ON later.grid_id = own.grid_id AND later.hour_ts = own.hour_ts + to_hours(lag_hours)
