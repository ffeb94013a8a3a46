-- uses: history
WITH shifts AS (
    SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_hours FROM history
), correlations AS (
    SELECT own.grid_id, lag_hours, count(own.solar_production_mw + later.ghi) AS n_pairs,
        nullif(corr(own.solar_production_mw, later.ghi), 'nan') AS r
    FROM shifts AS own
    LEFT JOIN history AS later ON later.grid_id = own.grid_id AND later.hour_ts = own.hour_ts + to_hours(lag_hours)
    GROUP BY ALL
)
SELECT * EXCLUDE (contends),
    contends AND row_number() OVER (PARTITION BY grid_id, contends ORDER BY abs(lag_hours), lag_hours) = 1 AS is_best
FROM (SELECT *, (r >= max(r) OVER (PARTITION BY grid_id) - 1e-9) IS TRUE AS contends FROM correlations)
