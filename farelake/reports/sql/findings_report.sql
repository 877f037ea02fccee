-- uses: hourly_metrics, daily_metrics, payment_metrics, zone_metrics
WITH hours AS (SELECT *, unnest(['All', pickup_month]) AS selection FROM hourly_metrics),
days AS (SELECT *, unnest(['All', pickup_month]) AS selection FROM daily_metrics),
payments AS (SELECT *, unnest(['All', pickup_month]) AS selection FROM payment_metrics),
zones AS (
    SELECT selection, PULocationID, sum(total_revenue::DECIMAL(30, 2)) AS revenue
    FROM (SELECT *, unnest(['All', pickup_month]) AS selection FROM zone_metrics)
    GROUP BY ALL
),
peaks AS (
    SELECT
        selection,
        avg(total_trips) FILTER (pickup_hour BETWEEN 17 AND 20) AS peak,
        avg(total_trips) FILTER (pickup_hour BETWEEN 2 AND 4) AS trough
    FROM hours GROUP BY selection
),
classes AS (
    SELECT
        selection, if(is_weekend, dayname(pickup_date), 'Weekday') AS day_class,
        sum(total_trips)::DOUBLE AS trips, sum(total_revenue::DECIMAL(30, 2))::DOUBLE AS revenue
    FROM days GROUP BY ALL
),
cards AS (
    SELECT
        selection,
        100 * sum(if(payment_type = 1, total_trips, 0)) / sum(total_trips) AS trips,
        100 * sum(if(payment_type = 1, total_revenue, 0)::DECIMAL(30, 2))
            / nullif(sum(total_revenue::DECIMAL(30, 2)), 0) AS revenue
    FROM payments GROUP BY selection
)
SELECT selection, 'hourly_volume' AS finding, pickup_hour::VARCHAR AS label, avg(total_trips) AS value
FROM hours GROUP BY ALL
UNION ALL SELECT
    selection, 'peak_ratio',
    unnest(['peak_trips', 'trough_trips', 'peak_ratio']), unnest([peak, trough, peak / trough])
FROM peaks
UNION ALL SELECT selection, 'day_class_trips', day_class, trips FROM classes
UNION ALL SELECT selection, 'day_class_revenue_per_trip', day_class, revenue / trips FROM classes
UNION ALL SELECT selection, 'card_share', unnest(['trips', 'revenue']), unnest([trips, revenue]) FROM cards
UNION ALL (
    SELECT selection, 'top_zone_lead', PULocationID::VARCHAR, revenue / nullif(lead(revenue) OVER best, 0)
    FROM zones
    WINDOW best AS (PARTITION BY selection ORDER BY revenue DESC, PULocationID)
    QUALIFY row_number() OVER best = 1
)
