-- uses: checked_trips
SELECT tpep_pickup_datetime, time_of_day FROM checked_trips
