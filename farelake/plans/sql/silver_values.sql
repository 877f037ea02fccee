-- The silver layer without the load time and source file, which differ from run to run.
-- uses: silver_trips
SELECT
    unnest(record), pickup_month, trip_duration_min, speed_mph, pickup_hour, pickup_dayofweek,
    time_of_day, is_weekend, tip_pct
FROM silver_trips
