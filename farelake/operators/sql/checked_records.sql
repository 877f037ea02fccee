-- Every published, delivered and reissued record, with silver's columns and each rule's verdict.
-- A double is rounded by way of its shortest decimal text. The decimal columns are for exact sums.
WITH records AS (
    SELECT 'raw' AS from_table, *, published AS record FROM raw_trips AS published
    UNION ALL BY NAME SELECT 'feed' AS from_table, * FROM feed_trips
    UNION ALL BY NAME SELECT 'reissued' AS from_table, * FROM reissued_trips
), timed AS (
    SELECT
        *,
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        date_diff('second', date_trunc('second', pickup), date_trunc('second', dropoff)) AS seconds,
        round(seconds * 100 / 60) / 100 AS trip_duration_min,
        trip_distance / (trip_duration_min / 60 + 0.0001) AS unrounded_speed,
        tip_amount / nullif(fare_amount + 0.0001, 0) * 100 AS unrounded_tip_pct
    FROM records
), enriched AS (
    SELECT
        *,
        coalesce(
            round(try_cast(unrounded_speed::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, unrounded_speed
        ) AS speed_mph,
        coalesce(
            round(try_cast(unrounded_tip_pct::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
            unrounded_tip_pct
        ) AS tip_pct,
        strftime(pickup, '%Y-%m') AS pickup_month,
        pickup::DATE AS pickup_date,
        hour(pickup)::INT AS pickup_hour,
        (dayofweek(pickup) + 1)::INT AS pickup_dayofweek,
        pickup_dayofweek IN (1, 7) AS is_weekend,
        CASE
            WHEN pickup_hour >= 21 THEN 'Night'
            WHEN pickup_hour >= 17 THEN 'Evening'
            WHEN pickup_hour >= 12 THEN 'Afternoon'
            WHEN pickup_hour >= 6 THEN 'Morning'
            ELSE 'Late Night'
        END AS time_of_day,
        CASE payment_type
            WHEN 1 THEN 'Credit Card'
            WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute'
            ELSE 'Unknown'
        END AS payment_label
    FROM timed
)
SELECT
    *,
    try_cast(fare_amount::VARCHAR AS DECIMAL(30, 10)) AS fare,
    try_cast(trip_distance::VARCHAR AS DECIMAL(30, 10)) AS miles,
    try_cast(tip_amount::VARCHAR AS DECIMAL(30, 10)) AS tip,
    try_cast(tip_pct::VARCHAR AS DECIMAL(30, 10)) AS tip_rate,
    try_cast(speed_mph::VARCHAR AS DECIMAL(30, 10)) AS speed,
    try_cast(trip_duration_min::VARCHAR AS DECIMAL(30, 10)) AS duration,
    (pickup_month IN ('2024-01', '2024-02')) IS TRUE AS month_ok,
    (
        pickup IS NOT NULL AND dropoff IS NOT NULL
        AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
        AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
    ) IS TRUE AS required_ok,
    (trip_distance > 0 AND trip_distance < 200 AND isfinite(trip_distance)) IS TRUE AS distance_ok,
    (fare_amount > 0 AND fare_amount < 1000 AND isfinite(fare_amount)) IS TRUE AS fare_ok,
    (passenger_count BETWEEN 1 AND 6) IS TRUE AS passengers_ok,
    (year(pickup) = 2024 AND year(dropoff) = 2024) IS TRUE AS year_ok,
    (trip_duration_min > 1 AND trip_duration_min < 300) IS TRUE AS duration_ok,
    (speed_mph < 100) IS TRUE AS speed_ok,
    [
        month_ok, required_ok, distance_ok, fare_ok, passengers_ok, year_ok, duration_ok, speed_ok
    ] AS passed,
    list_position(passed, false) AS failed_rule_no
FROM enriched
