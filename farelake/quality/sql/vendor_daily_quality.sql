-- uses: checked_trips, rule_names
WITH charged AS (
    SELECT VendorID, pickup_date, rule_no, rule_name, count(*) AS n
    FROM checked_trips LEFT JOIN rule_names ON rule_no = failed_rule_no
    GROUP BY ALL
)
SELECT
    VendorID,
    pickup_date,
    sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (rule_no IS NOT NULL), 0)::BIGINT AS n_rejected,
    100 * n_rejected / n_rows AS reject_pct,
    first(rule_name ORDER BY n DESC, rule_no) FILTER (rule_no IS NOT NULL) AS top_rule
FROM charged
GROUP BY VendorID, pickup_date
