-- uses: regional_feed
WITH steps AS (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY grid_id, region_name ORDER BY micros)) / 1e6 AS step
    FROM (SELECT DISTINCT grid_id, region_name, epoch_us(reading_ts) AS micros FROM regional_feed)
)
SELECT grid_id, region_name, count(*) AS n_instants, count(*) FILTER (micros % 1800000000 != 0) AS n_off_beat,
    min(step) AS min_step_s, median(step) AS median_step_s, max(step) AS max_step_s
FROM steps
GROUP BY ALL
