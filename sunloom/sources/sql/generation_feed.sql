-- The generation feed with plain UTC times, and null for non-finite values.
SELECT * REPLACE (
    timezone('UTC', reading_ts) AS reading_ts,
    timezone('UTC', received_at) AS received_at,
    if(isfinite(production_mw), production_mw, NULL) AS production_mw)
FROM generation_readings
