-- uses: solar_values
SELECT payload_id, grid_id, reading_ts, solar_production_mw FROM solar_values
