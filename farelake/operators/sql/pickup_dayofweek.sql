-- uses: checked_trips
SELECT tpep_pickup_datetime, pickup_dayofweek FROM checked_trips
