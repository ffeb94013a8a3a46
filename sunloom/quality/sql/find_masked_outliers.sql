-- uses: irradiance_feed
WITH instants AS (
    SELECT grid_id, reading_ts, measure, ceiling, avg(value) AS kept, avg(value) FILTER (value <= ceiling) AS sound
    FROM (SELECT * FROM irradiance_feed UNPIVOT (value FOR measure IN (ghi, dni, dhi)))
    JOIN (VALUES ('ghi', 1400), ('dni', 1000), ('dhi', 600)) AS limits (measure, ceiling) USING (measure)
    WHERE reading_ts IS NOT NULL
    GROUP BY ALL
)
SELECT grid_id, date_trunc('hour', reading_ts) AS hour_ts, measure, avg(kept) AS kept_value,
    avg(sound) AS sound_value
FROM instants
GROUP BY ALL
HAVING kept_value <= max(ceiling) AND kept_value - sound_value > 1e-6
