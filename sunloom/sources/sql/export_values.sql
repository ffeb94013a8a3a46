-- The usable lines of the regional exports, typed and with the text of their fields.
-- uses: export_lines
WITH fields AS (
    SELECT file_id, line_no, grid_id,
        parts[list_position(names, 'Date - Heure')] AS time_text,
        parts[list_position(names, 'Région')] AS region_text,
        parts[list_position(names, 'Solaire (MW)')] AS solar_text,
        parts[list_position(names, 'Consommation (MW)')] AS consumption_text,
        ['N/A', '-', 'ND', 'NA', 'NaN', 'NULL', 'null', 'None', 'n/a', ''] AS tokens,
        '^ *([+-]?(\d+|\d*\.\d*)([eE][+-]?\d+)?) *$' AS number,
        regexp_extract(time_text,
            '^(\d{4}-\d\d-\d\d[T ][\d:.]{5,})(?:Z|([+-])(\d\d):?(\d\d)?)?$', ['clock', 's', 'h', 'm']) AS t,
        try_cast(t['clock'] AS TIMESTAMP)
            - to_minutes((t['s'] || '0' || t['h'])::INT * 60 + (t['s'] || '0' || t['m'])::INT) AS reading_ts
    FROM export_lines
    WHERE list_has_all(names, ['Date', 'Date - Heure', 'Région', 'Solaire (MW)', 'Consommation (MW)'])
        AND len(parts) <= len(names)
        AND parts[list_position(names, 'Date')] IS DISTINCT FROM 'Date'
)
SELECT *,
    if(list_contains(tokens, region_text), NULL, region_text) AS region_name,
    [x FOR x IN [try_cast(regexp_extract(solar_text, number, 1) AS DOUBLE)] IF isfinite(x)][1] AS solar_production_mw,
    [x FOR x IN [try_cast(regexp_extract(consumption_text, number, 1) AS DOUBLE)] IF isfinite(x)][1] AS consumption_mw
FROM fields
WHERE reading_ts IS NOT NULL
