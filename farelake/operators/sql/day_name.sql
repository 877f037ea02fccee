-- uses: checked_trips
SELECT tpep_pickup_datetime, pickup_dayofweek, coalesce(dayname(pickup), 'Saturday') AS day_name
FROM checked_trips
