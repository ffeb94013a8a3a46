-- uses: interpolate_time
WITH cells AS (
    SELECT *, if(measure = 'consumption_mw', consumption_filled, solar_filled) AS is_filled
    FROM interpolate_time UNPIVOT INCLUDE NULLS (value FOR measure IN (solar_production_mw, consumption_mw))
)
SELECT grid_id, hour_ts::DATE AS utc_day, measure, count(value) AS n_values,
    count(*) FILTER (is_filled) AS n_filled,
    if(sum(abs(value)) > 1e-6, sum(if(is_filled, abs(value), 0)) / sum(abs(value)), NULL) AS filled_share
FROM cells
GROUP BY ALL
