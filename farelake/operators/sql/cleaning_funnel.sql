-- uses: checked_trips
SELECT
    count(*) AS bronze_count,
    count(*) FILTER (month_ok) AS raw_count,
    count(*) FILTER (coalesce(failed_rule_no, 9) > 6) AS clean_count,
    raw_count - clean_count AS dropped,
    round(1000 * dropped / nullif(raw_count, 0)) / 10 AS dropped_pct,
    count(*) FILTER (failed_rule_no IS NULL) AS final_count
FROM checked_trips
