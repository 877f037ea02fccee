-- uses: silver_trips
SELECT
    coalesce(origin.borough, 'Unknown') AS pickup_borough,
    coalesce(destination.borough, 'Unknown') AS dropoff_borough,
    time_of_day,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue
FROM silver_trips
LEFT JOIN zone_lookup AS origin ON origin.LocationID = PULocationID
LEFT JOIN zone_lookup AS destination ON destination.LocationID = DOLocationID
GROUP BY ALL
