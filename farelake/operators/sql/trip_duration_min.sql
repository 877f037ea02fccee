-- uses: checked_trips
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_min FROM checked_trips
