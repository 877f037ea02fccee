-- uses: checked_records
SELECT
    pickup_date,
    pickup_month,
    is_weekend,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    round(sum(100 * fare)::DOUBLE / count(fare)) / 100 AS avg_fare,
    round(sum(100 * miles)::DOUBLE / count(miles)) / 100 AS avg_distance,
    round(sum(tip), 2)::DOUBLE AS total_tips,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct
FROM checked_records
WHERE (from_table = 'raw' AND failed_rule_no IS NULL)
    OR (from_table IN ('raw', 'feed') AND pickup_month = '2024-03' AND list_bool_and(passed[2:]))
GROUP BY ALL
