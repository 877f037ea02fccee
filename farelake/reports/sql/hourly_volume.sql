-- uses: silver_trips
SELECT pickup_hour, count(*) / count(DISTINCT pickup_month) AS total_trips
FROM silver_trips
GROUP BY pickup_hour
