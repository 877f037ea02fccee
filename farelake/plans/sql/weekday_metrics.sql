-- uses: silver_trips
SELECT
    pickup_dayofweek,
    is_weekend,
    pickup_month,
    count(*) AS total_trips,
    round(sum(100 * fare)::DOUBLE / count(fare)) / 100 AS avg_fare,
    round(sum(100 * miles)::DOUBLE / count(miles)) / 100 AS avg_distance,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct,
    dayname(pickup) AS day_name
FROM silver_trips
GROUP BY ALL
