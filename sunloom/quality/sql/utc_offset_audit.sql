-- uses: export_values
SELECT grid_id, try_cast(time_text[:10] AS DATE) AS written_day,
    CASE WHEN time_text LIKE '%Z' THEN '+00:00'
        WHEN t['s'] = '' THEN 'none'
        ELSE t['s'] || t['h'] || ':' || rpad(t['m'], 2, '0') END AS utc_offset,
    count(*) AS n_lines, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
    count(DISTINCT date_trunc('hour', reading_ts)) AS n_utc_hours
FROM export_values
GROUP BY ALL
