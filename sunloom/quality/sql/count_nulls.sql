-- uses: history_values
SELECT grid_id, measure, count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_missing,
    count(*) FILTER (value IS NULL AND n_known = 5) AS n_only_missing,
    count(*) FILTER (n_known = 6) AS n_complete
FROM (SELECT *, count(value) OVER (PARTITION BY grid_id, hour_ts) AS n_known FROM history_values)
GROUP BY ALL
