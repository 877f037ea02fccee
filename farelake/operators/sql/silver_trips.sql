-- The published records that pass every rule.
-- uses: checked_trips
SELECT * FROM checked_trips WHERE failed_rule_no IS NULL
