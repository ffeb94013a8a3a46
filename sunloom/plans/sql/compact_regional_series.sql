SELECT reading_id, grid_id, region_name, timezone('UTC', reading_ts) AS reading_ts,
    row_number() OVER (
        PARTITION BY grid_id ORDER BY region_name NULLS LAST, reading_ts NULLS LAST, reading_id) AS series_pos
FROM (SELECT DISTINCT * FROM regional_readings)
