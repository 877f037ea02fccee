-- The exact numbers of routes that the sketches estimate.
-- uses: silver_trips
SELECT
    coalesce(pickup_date::VARCHAR, pickup_month, 'All') AS pickup_period,
    count(*) AS total_trips,
    count(DISTINCT (PULocationID, DOLocationID)) AS routes
FROM silver_trips
GROUP BY ROLLUP (pickup_month, pickup_date)
HAVING count(*) > 0
