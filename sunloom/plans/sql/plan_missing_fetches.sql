-- uses: resolved_runs, solar_values, site_values
WITH runs AS (
    SELECT * REPLACE (max(today) OVER (PARTITION BY grid_id) AS today),
        unnest(['generation', 'irradiance']) AS source
    FROM resolved_runs
), needed AS (
    SELECT DISTINCT grid_id, source, today,
        unnest(generate_series(first_day, least(last_day, today), INTERVAL 1 DAY))::DATE AS day
    FROM runs
    WHERE status = 'ok'
), covered AS (
    SELECT grid_id, 'generation' AS source, start_date, end_date FROM solar_values
    UNION
    SELECT grid_id, 'irradiance', start_date, end_date FROM site_values
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY grid_id, source ORDER BY day)::INT AS stretch
    FROM needed
    ANTI JOIN covered
        ON covered.grid_id = needed.grid_id AND covered.source = needed.source
        AND day BETWEEN start_date AND end_date
)
SELECT grid_id, source, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
    if(source = 'irradiance', if(today - min(day) > 92, 'archive', 'forecast'), NULL) AS endpoint
FROM missing
GROUP BY grid_id, source, today, stretch
