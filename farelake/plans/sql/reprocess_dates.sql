-- uses: checked_records, daily_metrics
WITH silver AS (
    SELECT pickup_date, count(*) AS trips, round(sum(fare), 2)::DOUBLE AS revenue
    FROM checked_records
    WHERE failed_rule_no IS NULL AND from_table = CASE
        WHEN pickup_date BETWEEN '2024-02-12' AND '2024-02-14' THEN 'reissued' ELSE 'raw'
    END
    GROUP BY pickup_date
)
SELECT
    pickup_date,
    coalesce(trips, 0) AS silver_trips,
    coalesce(revenue, 0) AS silver_revenue,
    coalesce(total_trips, 0) AS gold_trips
FROM silver FULL JOIN daily_metrics USING (pickup_date)
