-- One row per silver trip and continuous measure with a finite value.
-- uses: silver_trips
SELECT * FROM (
    UNPIVOT (
        SELECT
            pickup_month, pickup_date,
            trip_distance, fare_amount, trip_duration_min, speed_mph, tip_pct
        FROM silver_trips
    )
    ON trip_distance, fare_amount, trip_duration_min, speed_mph, tip_pct
    INTO NAME measure VALUE value
)
WHERE isfinite(value)
