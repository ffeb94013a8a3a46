SELECT reading_id, row_number() OVER same_key AS occurrence, grid_id, region_name,
    timezone('UTC', reading_ts) AS reading_ts, min(reading_id) OVER same_key AS first_reading_id
FROM regional_readings
WINDOW same_key AS (PARTITION BY grid_id, region_name, reading_ts ORDER BY reading_id)
QUALIFY occurrence > 1
