-- uses: checked_trips
SELECT tpep_pickup_datetime, pickup_hour FROM checked_trips
