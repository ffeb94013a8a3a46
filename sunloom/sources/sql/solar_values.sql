-- The solar readings of all generation responses, with their payload's columns.
WITH entries AS (
    SELECT * EXCLUDE (body),
        unnest(json_extract(if(json_valid(body), body, NULL), '$.actual_generations_per_production_type[*]')) AS entry
    FROM generation_payloads
), elements AS (
    SELECT * EXCLUDE (entry), unnest(json_extract(entry, '$.values[*]')) AS element
    FROM entries
    WHERE (entry ->> '$.production_type') = 'SOLAR'
), timed AS (
    SELECT *,
        regexp_extract(element ->> '$.start_date',
            '^(\d{4}-\d\d-\d\d[T ][\d:.]{5,})(?:Z|([+-])(\d\d):?(\d\d)?)?$', ['clock', 's', 'h', 'm']) AS t,
        try_cast(t['clock'] AS TIMESTAMP)
            - to_minutes((t['s'] || '0' || t['h'])::INT * 60 + (t['s'] || '0' || t['m'])::INT) AS reading_ts
    FROM elements
)
SELECT payload_id, grid_id, start_date, end_date, timezone('UTC', fetched_at) AS fetched_at, reading_ts,
    nullif(try_cast((element -> '$.value')::VARCHAR AS DOUBLE), 'inf') AS solar_production_mw
FROM timed
WHERE reading_ts IS NOT NULL
