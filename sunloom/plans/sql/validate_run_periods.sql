-- uses: resolved_runs
SELECT run_id, first_day, last_day, output_format, status,
    if(status = 'ok', first_day > today, NULL) AS start_in_future,
    if(status = 'ok', last_day > today, NULL) AS end_in_future
FROM resolved_runs
