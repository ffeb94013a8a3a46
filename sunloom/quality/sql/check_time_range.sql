-- uses: solar_values, site_values
WITH readings AS (
    SELECT 'generation' AS source, payload_id, start_date, end_date, reading_ts FROM solar_values
    UNION ALL
    SELECT DISTINCT 'irradiance', payload_id, start_date, end_date, reading_ts FROM site_values
)
SELECT source, payload_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    first_ts > end_date::TIMESTAMP OR last_ts < start_date::TIMESTAMP AS wholly_outside,
    count(*) FILTER (reading_ts::DATE NOT BETWEEN start_date AND end_date) AS n_outside
FROM readings
GROUP BY source, payload_id, start_date, end_date
