-- uses: silver_trips
SELECT
    payment_type,
    pickup_month,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct
FROM silver_trips
GROUP BY ALL
