-- uses: silver_trips
SELECT
    PULocationID,
    DOLocationID,
    pickup_month,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    round(sum(100 * fare)::DOUBLE / count(fare)) / 100 AS avg_fare,
    round(sum(100 * miles)::DOUBLE / count(miles)) / 100 AS avg_distance,
    round(sum(100 * duration)::DOUBLE / count(duration)) / 100 AS avg_duration_min,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY PULocationID, pickup_month)
        AS origin_share_pct
FROM silver_trips
GROUP BY PULocationID, DOLocationID, pickup_month
