-- Each call of the build with its defaults filled in, and its status.
WITH resolved AS (
    SELECT run_id, grid_id, timezone('UTC', requested_at)::DATE AS today,
        if(start_date IS NULL, today - 1,
            try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS first_day,
        if(end_date IS NULL, today, try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS last_day,
        coalesce(output_format, 'csv') AS output_format
    FROM run_requests
)
SELECT *,
    CASE WHEN output_format NOT IN ('csv', 'json') THEN 'bad_format'
        WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
        WHEN first_day > last_day THEN 'start_after_end'
        ELSE 'ok' END AS status
FROM resolved
