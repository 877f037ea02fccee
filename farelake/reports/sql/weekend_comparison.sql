-- uses: daily_metrics
SELECT
    CASE WHEN is_weekend THEN dayname(pickup_date) ELSE 'Weekday' END AS day_class,
    sum(days.total_trips)::BIGINT AS total_trips,
    sum(total_revenue::DECIMAL(30, 2))::DOUBLE / sum(days.total_trips) AS revenue_per_trip
FROM daily_metrics AS days
GROUP BY day_class
