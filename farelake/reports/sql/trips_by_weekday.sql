-- uses: silver_trips
SELECT dayname(pickup) AS day_name, pickup_dayofweek, is_weekend, count(*) AS total_trips
FROM silver_trips
GROUP BY ALL
