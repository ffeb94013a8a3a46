-- The usable per-site readings of all weather responses, with their payload's columns.
-- uses: weather_sites
WITH arrays AS (
    SELECT * EXCLUDE (site),
        try_cast((site -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
        try_cast((site -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude,
        json_extract_string(site, '$.hourly.time[*]') AS times,
        try_cast(site -> '$.hourly.shortwave_radiation_instant' AS JSON[]) AS ghis,
        try_cast(site -> '$.hourly.direct_radiation_instant' AS JSON[]) AS dnis,
        try_cast(site -> '$.hourly.diffuse_radiation_instant' AS JSON[]) AS dhis
    FROM weather_sites
), slots AS (
    SELECT * EXCLUDE (times, ghis, dnis, dhis), generate_subscripts(times, 1)::INT AS slot_no,
        unnest(times) AS time_text, unnest(ghis) AS ghi, unnest(dnis) AS dni, unnest(dhis) AS dhi
    FROM arrays
    WHERE least(len(times), len(ghis), len(dnis), len(dhis)) = greatest(len(times), len(ghis), len(dnis), len(dhis))
), timed AS (
    SELECT *,
        regexp_extract(time_text,
            '^(\d{4}-\d\d-\d\d[T ][\d:.]{5,})(?:Z|([+-])(\d\d):?(\d\d)?)?$', ['clock', 's', 'h', 'm']) AS t,
        try_cast(t['clock'] AS TIMESTAMP)
            - to_minutes((t['s'] || '0' || t['h'])::INT * 60 + (t['s'] || '0' || t['m'])::INT) AS reading_ts
    FROM slots
)
SELECT * EXCLUDE (t, time_text) REPLACE (
    timezone('UTC', fetched_at) AS fetched_at,
    nullif(try_cast(ghi::VARCHAR AS DOUBLE), 'inf') AS ghi,
    nullif(try_cast(dni::VARCHAR AS DOUBLE), 'inf') AS dni,
    nullif(try_cast(dhi::VARCHAR AS DOUBLE), 'inf') AS dhi)
FROM timed
WHERE reading_ts IS NOT NULL
