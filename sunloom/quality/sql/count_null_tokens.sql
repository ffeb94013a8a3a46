-- uses: export_values
WITH blanks AS (
    SELECT file_id, tokens, 'region_name' AS field_name, region_text AS written
    FROM export_values WHERE region_name IS NULL
    UNION ALL
    SELECT file_id, tokens, 'solar_production_mw', solar_text FROM export_values WHERE solar_production_mw IS NULL
    UNION ALL
    SELECT file_id, tokens, 'consumption_mw', consumption_text FROM export_values WHERE consumption_mw IS NULL
)
SELECT field_name,
    CASE WHEN written IS NULL THEN 'absent'
        WHEN list_contains(tokens, written) THEN 'token'
        ELSE 'other_text' END AS kind,
    coalesce(written, '') AS raw_text, count(*) AS n_lines, count(DISTINCT file_id) AS n_files
FROM blanks
GROUP BY ALL
