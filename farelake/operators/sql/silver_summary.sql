-- uses: silver_trips
SELECT
    round(sum(100 * miles)::DOUBLE / count(*)) / 100 AS avg_distance_miles,
    round(sum(100 * fare)::DOUBLE / count(*)) / 100 AS avg_fare_usd,
    round(sum(100 * duration)::DOUBLE / count(*)) / 100 AS avg_duration_min,
    round(sum(100 * speed)::DOUBLE / count(*)) / 100 AS avg_speed_mph,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct
FROM silver_trips
