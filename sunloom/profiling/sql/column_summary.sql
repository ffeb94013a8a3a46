-- uses: history_values
SELECT grid_id, measure, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value) AS median_value, stddev_samp(value) AS sd_value
FROM history_values
GROUP BY ALL
