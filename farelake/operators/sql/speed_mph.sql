-- uses: checked_trips
SELECT trip_distance, trip_duration_min, speed_mph FROM checked_trips
