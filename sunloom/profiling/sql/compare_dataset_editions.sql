-- uses: load_dataset_csv
WITH cells AS (
    SELECT *, if(edition = 'origin', value, NULL) AS a, if(edition = 'corrected', value, NULL) AS b
    FROM load_dataset_csv UNPIVOT INCLUDE NULLS (
        value FOR measure IN (solar_production_mw, ghi, dni, dhi, solar_production_mw_csv, consumption_mw))
), editions AS (
    SELECT grid_id, measure, avg(a) AS origin_mean, max(a) AS origin_max, stddev_samp(a) AS origin_sd,
        avg(b) AS corrected_mean, max(b) AS corrected_max, stddev_samp(b) AS corrected_sd
    FROM cells
    GROUP BY ALL
    HAVING bool_or(edition = 'origin') AND bool_or(edition = 'corrected')
), changes AS (
    SELECT grid_id, measure, count(change) AS n_shared, avg(change) AS mean_abs_change
    FROM (SELECT grid_id, measure, hour_ts, abs(avg(a) - avg(b)) AS change FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM editions JOIN changes USING (grid_id, measure)
