-- uses: checked_trips
SELECT tpep_pickup_datetime, is_weekend FROM checked_trips
