-- The stream ends in the table that the batch job builds.
-- uses: unified_hourly
SELECT * FROM unified_hourly
