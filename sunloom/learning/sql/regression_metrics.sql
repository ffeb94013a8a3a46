-- uses: history
WITH pairs AS (
    SELECT today.grid_id, today.solar_production_mw AS y, y - yesterday.solar_production_mw AS e
    FROM history AS today
    JOIN history AS yesterday
        ON yesterday.grid_id = today.grid_id AND yesterday.hour_ts = today.hour_ts - INTERVAL 24 HOUR
)
SELECT grid_id, count(*) AS n_pairs, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    if(min(y) < max(y), 1 - avg(e * e) / var_pop(y), NULL) AS r2
FROM pairs
WHERE e IS NOT NULL
GROUP BY grid_id
