-- uses: checked_trips, rule_names
SELECT unnest(record), rule_name AS reject_rule
FROM checked_trips JOIN rule_names ON rule_no = failed_rule_no
