-- The star schema's trips with their dimensions, apart from their ids.
-- uses: silver_trips
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type,
    fare_amount, pickup_date, dayname(pickup_date) AS day_name,
    origin.zone_name AS pickup_zone, origin.borough AS pickup_borough,
    destination.zone_name AS dropoff_zone, destination.borough AS dropoff_borough, payment_label
FROM silver_trips
LEFT JOIN zone_lookup AS origin ON origin.LocationID = PULocationID
LEFT JOIN zone_lookup AS destination ON destination.LocationID = DOLocationID
