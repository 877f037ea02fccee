-- The distances and fares from which the clipping of each tariff's limits starts.
-- uses: checked_trips
SELECT * FROM (
    UNPIVOT (SELECT RatecodeID, trip_distance, fare_amount FROM checked_trips WHERE month_ok)
    ON trip_distance, fare_amount INTO NAME measure VALUE value
)
WHERE isfinite(value) AND value > 0
