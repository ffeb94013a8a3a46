-- uses: load_dataset_csv
WITH sizes AS (
    SELECT grid_id, edition, count(*) AS n_rows,
        avg(solar_production_mw_csv) / nullif(avg(solar_production_mw), 0) AS csv_ratio
    FROM load_dataset_csv
    GROUP BY ALL
), days AS (
    SELECT grid_id, edition, hour_ts::DATE AS utc_day, avg(ghi) AS ghi, avg(solar_production_mw) AS solar,
        avg(solar_production_mw_csv) AS regional
    FROM load_dataset_csv
    WHERE ghi + solar_production_mw + solar_production_mw_csv IS NOT NULL
    GROUP BY ALL
), trends AS (
    SELECT grid_id, edition, count(*) AS n_days, nullif(corr(ghi, solar), 'nan') AS r_ghi_solar,
        nullif(corr(solar, regional), 'nan') AS r_solar_csv
    FROM days
    GROUP BY ALL
), highest AS (
    SELECT grid_id, edition, measure, hour(hour_ts)::INT AS peak
    FROM load_dataset_csv UNPIVOT (value FOR measure IN (dni, solar_production_mw, solar_production_mw_csv))
    GROUP BY 1, 2, 3, 4
    QUALIFY median(value) >= max(median(value)) OVER (PARTITION BY grid_id, edition, measure) - 1e-9
), peaks AS (
    SELECT grid_id, edition,
        min(peak) FILTER (measure = 'dni') AS peak_hour_dni,
        min(peak) FILTER (measure = 'solar_production_mw') AS peak_hour_solar,
        min(peak) FILTER (measure = 'solar_production_mw_csv') AS peak_hour_csv
    FROM highest
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_days, 0) AS n_days)
FROM sizes LEFT JOIN trends USING (grid_id, edition) LEFT JOIN peaks USING (grid_id, edition)
