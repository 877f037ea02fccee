-- uses: silver_trips
SELECT
    PULocationID,
    pickup_month,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    round(sum(100 * fare)::DOUBLE / count(fare)) / 100 AS avg_fare,
    round(sum(100 * miles)::DOUBLE / count(miles)) / 100 AS avg_distance,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct
FROM silver_trips
GROUP BY ALL
