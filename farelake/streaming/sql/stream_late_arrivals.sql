-- uses: checked_records
SELECT
    pickup_date,
    count(*) FILTER (NOT late) AS on_time_trips,
    round(sum(if(late, 0, fare)), 2)::DOUBLE AS on_time_revenue,
    count(*) FILTER (late) AS late_trips,
    round(sum(if(late, fare, 0)), 2)::DOUBLE AS late_revenue
FROM (SELECT *, delivered_at > pickup + INTERVAL 72 HOUR AS late FROM checked_records)
WHERE from_table = 'feed' AND failed_rule_no IS NULL
GROUP BY pickup_date
