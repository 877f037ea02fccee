-- uses: checked_trips
SELECT unnest(record) FROM checked_trips WHERE distance_ok
