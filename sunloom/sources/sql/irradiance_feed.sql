-- The irradiance feed with plain UTC times, and null for non-finite values.
SELECT * REPLACE (
    timezone('UTC', reading_ts) AS reading_ts,
    timezone('UTC', received_at) AS received_at,
    if(isfinite(ghi), ghi, NULL) AS ghi,
    if(isfinite(dni), dni, NULL) AS dni,
    if(isfinite(dhi), dhi, NULL) AS dhi)
FROM irradiance_readings
