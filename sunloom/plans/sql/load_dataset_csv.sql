WITH lines AS (
    SELECT line.*, string_split(line.line_text, ',') AS parts,
        string_split(regexp_replace(header.line_text, '^\x{FEFF}', ''), ',') AS names
    FROM dataset_csv_lines AS line
    JOIN dataset_csv_lines AS header ON header.file_id = line.file_id AND header.line_no = 1
), typed AS (
    SELECT *,
        [if(isfinite(x), x, NULL)
            FOR x IN [try_cast(regexp_extract(part, '^ *([+-]?(\d+|\d*\.\d*)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
                FOR part IN parts]] AS numbers,
        regexp_extract(parts[list_position(names, 'timestamp')],
            '^(\d{4}-\d\d-\d\d[T ][\d:.]{5,})(?:Z|([+-])(\d\d):?(\d\d)?)?$', ['clock', 's', 'h', 'm']) AS t,
        try_cast(t['clock'] AS TIMESTAMP)
            - to_minutes((t['s'] || '0' || t['h'])::INT * 60 + (t['s'] || '0' || t['m'])::INT) AS hour_ts
    FROM lines
    WHERE len(parts) <= len(names) AND list_has_all(names,
        ['timestamp', 'solar_production_mw', 'ghi', 'dni', 'dhi', 'solar_production_mw_csv', 'consumption_mw'])
)
SELECT file_id, line_no, grid_id, edition, hour_ts,
    numbers[list_position(names, 'solar_production_mw')] AS solar_production_mw,
    numbers[list_position(names, 'ghi')] AS ghi,
    numbers[list_position(names, 'dni')] AS dni,
    numbers[list_position(names, 'dhi')] AS dhi,
    numbers[list_position(names, 'solar_production_mw_csv')] AS solar_production_mw_csv,
    numbers[list_position(names, 'consumption_mw')] AS consumption_mw
FROM typed
WHERE hour_ts IS NOT NULL
