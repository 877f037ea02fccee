-- uses: checked_trips
SELECT tpep_pickup_datetime, pickup_date FROM checked_trips
