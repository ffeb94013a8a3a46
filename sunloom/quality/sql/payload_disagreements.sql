-- uses: solar_values
WITH payloads AS (
    SELECT grid_id, reading_ts, payload_id, fetched_at, avg(solar_production_mw) AS mw
    FROM solar_values
    WHERE solar_production_mw IS NOT NULL
    GROUP BY ALL
)
SELECT grid_id, reading_ts, count(*) AS n_payloads, min(mw) AS min_mw, max(mw) AS max_mw, avg(mw) AS mean_mw,
    last(mw ORDER BY fetched_at, payload_id) AS latest_mw
FROM payloads
GROUP BY ALL
HAVING max_mw - min_mw > 1e-6
