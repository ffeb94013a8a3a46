-- Writing and reading back changes nothing but non-finite values.
-- uses: history
SELECT * FROM history
