-- uses: resolved_runs, collect_generation, collect_irradiance, export_totals
WITH chosen AS (
    SELECT *,
        (SELECT first(payload_id ORDER BY fetched_at, payload_id) FROM generation_payloads AS saved
            WHERE saved.grid_id = run.grid_id AND start_date = first_day AND end_date = last_day) AS generation_id,
        (SELECT first(payload_id ORDER BY fetched_at, payload_id) FROM irradiance_payloads AS saved
            WHERE saved.grid_id = run.grid_id AND start_date = first_day AND end_date = last_day) AS irradiance_id
    FROM resolved_runs AS run
), generation AS (
    SELECT payload_id AS generation_id, date_trunc('hour', reading_ts) AS hour_ts,
        if(avg(solar_production_mw) <= 22000, greatest(avg(solar_production_mw), 0), NULL) AS solar
    FROM collect_generation
    GROUP BY ALL
), irradiance AS (
    SELECT payload_id AS irradiance_id, date_trunc('hour', reading_ts) AS hour_ts,
        avg(ghi) <= 1400 AND avg(dni) <= 1000 AND avg(dhi) <= 600 AS is_whole
    FROM collect_irradiance
    GROUP BY ALL
), marked AS (
    SELECT * REPLACE (
        CASE WHEN status != 'ok' THEN status
            WHEN (generation_id IN (SELECT generation_id FROM generation)) IS NOT TRUE THEN 'no_generation'
            WHEN (irradiance_id IN (SELECT irradiance_id FROM irradiance)) IS NOT TRUE THEN 'no_irradiance'
            WHEN grid_id NOT IN (SELECT grid_id FROM load_regional_csv) THEN 'no_regional'
            ELSE 'ok' END AS status)
    FROM chosen
), built AS (
    SELECT run_id, hour_ts, solar,
        is_whole AND solar + solar_production_mw_csv + consumption_mw IS NOT NULL AS is_complete
    FROM marked
    JOIN generation USING (generation_id)
    JOIN irradiance USING (irradiance_id, hour_ts)
    JOIN export_totals USING (grid_id, hour_ts)
    WHERE status = 'ok' AND hour_ts::DATE BETWEEN first_day AND last_day
)
SELECT run_id, grid_id, status,
    if(status = 'ok', count(hour_ts), NULL) AS n_rows,
    if(status = 'ok', count(*) FILTER (is_complete), NULL) AS n_complete,
    sum(solar) AS solar_mwh
FROM marked LEFT JOIN built USING (run_id)
GROUP BY run_id, grid_id, status
