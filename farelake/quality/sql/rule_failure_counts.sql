-- uses: checked_trips, rule_names
WITH failures AS (
    SELECT
        failed_rule_no,
        list_filter(range(1, 9), lambda number: NOT passed[number]) AS failed,
        unnest(list_filter(range(1, 9), lambda number: NOT passed[number])) AS rule_no
    FROM checked_trips
)
SELECT
    rule_no,
    rule_name,
    count(failed) AS failed_any,
    count(*) FILTER (failed_rule_no = rule_no) AS failed_first,
    count(*) FILTER (len(failed) = 1) AS failed_only
FROM rule_names LEFT JOIN failures USING (rule_no)
GROUP BY rule_no, rule_name
