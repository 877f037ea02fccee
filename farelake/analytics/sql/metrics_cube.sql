-- uses: silver_trips
SELECT
    grouping(pickup_month, time_of_day, PULocationID, payment_type)::INT AS rollup_mask,
    pickup_month,
    time_of_day,
    PULocationID,
    payment_type,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    round(sum(100 * fare)::DOUBLE / count(fare)) / 100 AS avg_fare,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct
FROM silver_trips
GROUP BY CUBE (pickup_month, time_of_day, PULocationID, payment_type)
HAVING count(*) > 0
