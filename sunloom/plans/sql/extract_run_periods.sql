-- uses: resolved_runs, history
SELECT run_id, history.*
FROM resolved_runs JOIN history USING (grid_id)
WHERE status = 'ok' AND hour_ts::DATE BETWEEN first_day AND last_day
