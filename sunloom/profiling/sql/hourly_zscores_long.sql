-- uses: history_values
SELECT grid_id, hour_ts, measure, strftime(hour_ts, '%H') AS hour_of_day,
    (value - avg(value) OVER series) / nullif(stddev_samp(value) OVER series, 0) AS z_score
FROM history_values
WHERE measure != 'consumption_mw'
WINDOW series AS (PARTITION BY grid_id, measure)
