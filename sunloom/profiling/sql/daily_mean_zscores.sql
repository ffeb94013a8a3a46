-- uses: history
WITH days AS (
    SELECT grid_id, hour_ts::DATE AS utc_day, count(*) AS n_hours, avg(ghi) AS ghi,
        avg(solar_production_mw) AS solar_production_mw, avg(solar_production_mw_csv) AS solar_production_mw_csv
    FROM history
    WHERE ghi + solar_production_mw + solar_production_mw_csv IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (ghi - avg(ghi) OVER grid) / nullif(stddev_samp(ghi) OVER grid, 0) AS ghi_z,
    (solar_production_mw - avg(solar_production_mw) OVER grid)
        / nullif(stddev_samp(solar_production_mw) OVER grid, 0) AS solar_z,
    (solar_production_mw_csv - avg(solar_production_mw_csv) OVER grid)
        / nullif(stddev_samp(solar_production_mw_csv) OVER grid, 0) AS csv_z
FROM days
WINDOW grid AS (PARTITION BY grid_id)
