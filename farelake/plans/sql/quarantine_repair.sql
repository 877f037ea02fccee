-- uses: checked_trips, silver_trips
WITH routes AS (
    SELECT PULocationID, DOLocationID, list_sort(list(trip_distance))[(count(*) + 1) // 2] AS usual_miles
    FROM silver_trips GROUP BY ALL
), riders AS (
    SELECT list_sort(list(passenger_count))[(count(*) + 1) // 2] AS usual_riders FROM silver_trips
), filled AS (
    SELECT
        *,
        coalesce(passenger_count, 0) = 0 AS passengers_filled,
        coalesce(trip_distance, 0) = 0 OR isnan(trip_distance) AS distance_filled,
        if(passengers_filled, usual_riders, passenger_count) AS new_riders,
        if(distance_filled, usual_miles, trip_distance) AS new_miles,
        new_miles / (trip_duration_min / 60 + 0.0001) AS exact_speed,
        round(try_cast(exact_speed::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS new_speed
    FROM checked_trips LEFT JOIN routes USING (PULocationID, DOLocationID), riders
    WHERE failed_rule_no IS NOT NULL
)
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    new_riders AS passenger_count, new_miles AS trip_distance, fare_amount, new_speed AS speed_mph,
    passengers_filled, distance_filled
FROM filled
WHERE month_ok AND fare_ok AND year_ok AND duration_ok
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND new_riders BETWEEN 1 AND 6 AND new_miles > 0 AND new_miles < 200 AND new_speed < 100
