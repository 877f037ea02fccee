-- uses: silver_trips
WITH routes AS (
    SELECT
        PULocationID,
        DOLocationID,
        count(*) AS route_trips,
        list(round(fare, 2) ORDER BY fare)[ceil(count(*) / 4)::INT] AS q1,
        list(round(fare, 2) ORDER BY fare)[ceil(3 * count(*) / 4)::INT] AS q3
    FROM silver_trips
    GROUP BY PULocationID, DOLocationID
    HAVING count(*) >= 10
)
SELECT
    PULocationID, DOLocationID, tpep_pickup_datetime, trip_distance, fare_amount, route_trips,
    q1::DOUBLE AS q1_fare, q3::DOUBLE AS q3_fare
FROM silver_trips JOIN routes USING (PULocationID, DOLocationID)
WHERE round(fare, 2) < q1 - 3 * (q3 - q1) OR round(fare, 2) > q3 + 3 * (q3 - q1)
