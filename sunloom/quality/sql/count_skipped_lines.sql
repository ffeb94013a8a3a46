-- uses: export_lines
WITH lines AS (
    SELECT file_id, parts[list_position(names, 'Date')] = 'Date' AS says_date,
        CASE WHEN line_no = 1 THEN NULL
            WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN len(parts) > len(names) THEN 'long'
            WHEN len(parts) < len(names) THEN 'short'
            ELSE 'whole' END AS kind
    FROM export_lines
)
SELECT file_id, count(kind) AS n_lines,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'long') AS n_too_long,
    count(*) FILTER (kind = 'short') AS n_short,
    n_blank + n_too_long AS n_skipped,
    count(*) FILTER (says_date AND kind IN ('short', 'whole')) AS n_repeated_headers
FROM lines
GROUP BY file_id
