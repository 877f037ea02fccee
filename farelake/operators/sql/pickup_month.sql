-- uses: checked_trips
SELECT tpep_pickup_datetime, pickup_month FROM checked_trips
