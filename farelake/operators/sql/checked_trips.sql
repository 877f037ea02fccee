-- The published records with their verdicts.
-- uses: checked_records
SELECT * FROM checked_records WHERE from_table = 'raw'
