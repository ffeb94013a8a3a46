-- The stored hourly table in long form, nulls included.
-- uses: history
SELECT * FROM history UNPIVOT INCLUDE NULLS (
    value FOR measure IN (solar_production_mw, ghi, dni, dhi, solar_production_mw_csv, consumption_mw))
