-- uses: hourly_metrics, daily_metrics, zone_metrics, payment_metrics, weekday_metrics
SELECT
    table_name, pickup_month, group_key, total_trips, total_revenue, avg_fare, avg_distance,
    avg_duration_min, total_tips, avg_tip_pct, avg_passengers
FROM (
    SELECT 'hourly_metrics' AS table_name, pickup_hour::VARCHAR AS group_key, * FROM hourly_metrics
    UNION ALL BY NAME
    SELECT 'daily_metrics' AS table_name, pickup_date::VARCHAR AS group_key, * FROM daily_metrics
    UNION ALL BY NAME
    SELECT 'zone_metrics' AS table_name, PULocationID::VARCHAR AS group_key, * FROM zone_metrics
    UNION ALL BY NAME
    SELECT 'payment_metrics' AS table_name, payment_type::VARCHAR AS group_key, *
    FROM payment_metrics
    UNION ALL BY NAME
    SELECT 'weekday_metrics' AS table_name, pickup_dayofweek::VARCHAR AS group_key, *
    FROM weekday_metrics
)
