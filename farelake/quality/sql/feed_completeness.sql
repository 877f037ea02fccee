-- uses: checked_records
SELECT
    pickup_date,
    count(*) AS total_trips,
    round(10000 * count(*) FILTER (delay_days <= 1) / count(*)) / 100 AS within_1d_pct,
    round(10000 * count(*) FILTER (delay_days <= 2) / count(*)) / 100 AS within_2d_pct,
    round(10000 * count(*) FILTER (delay_days <= 3) / count(*)) / 100 AS within_3d_pct,
    round(10000 * count(*) FILTER (delay_days <= 7) / count(*)) / 100 AS within_7d_pct,
    round(10000 * count(*) FILTER (delay_days <= 14) / count(*)) / 100 AS within_14d_pct,
    round(10000 * count(*) FILTER (delay_days <= 28) / count(*)) / 100 AS within_28d_pct,
    max(delivered_at) AS last_delivery
FROM (
    SELECT *, date_diff('microsecond', pickup, delivered_at) / 86400e6 AS delay_days
    FROM checked_records
    WHERE from_table = 'feed' AND failed_rule_no IS NULL
)
GROUP BY pickup_date
