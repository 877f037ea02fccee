-- uses: daily_metrics, hourly_metrics, weekday_metrics, labelled_payments, zone_metrics
-- A null month below stands for all months together.
WITH cards AS (
    SELECT
        pickup_month,
        coalesce(sum(total_trips), 0)::DOUBLE AS total_trips,
        coalesce(sum(total_revenue::DECIMAL(30, 2)), 0)::DOUBLE AS total_revenue,
        sum(round(100 * avg_fare)) / (100 * count(avg_fare)) AS avg_fare,
        sum(round(100 * avg_distance)) / (100 * count(avg_distance)) AS avg_distance,
        sum(round(100 * avg_tip_pct)) / (100 * count(avg_tip_pct)) AS avg_tip_pct
    FROM daily_metrics
    GROUP BY ROLLUP (pickup_month)
), panels AS (
    SELECT pickup_month, 'kpis' AS panel, label, value
    FROM cards UNPIVOT INCLUDE NULLS (
        value FOR label IN (total_trips, total_revenue, avg_fare, avg_distance, avg_tip_pct)
    )
    UNION ALL
    SELECT pickup_month, 'daily_revenue_trend', pickup_date::VARCHAR, max(total_revenue)
    FROM daily_metrics GROUP BY pickup_date, ROLLUP (pickup_month)
    UNION ALL
    SELECT pickup_month, 'hourly_profile', pickup_hour::VARCHAR, avg(total_trips)
    FROM hourly_metrics GROUP BY pickup_hour, ROLLUP (pickup_month)
    UNION ALL
    SELECT pickup_month, 'trips_by_weekday', day_name, sum(total_trips)::DOUBLE
    FROM weekday_metrics GROUP BY day_name, ROLLUP (pickup_month)
    UNION ALL
    SELECT pickup_month, 'revenue_by_payment', payment_label, sum(revenue)::DOUBLE
    FROM labelled_payments GROUP BY payment_label, ROLLUP (pickup_month)
    UNION ALL
    SELECT
        pickup_month, 'top_zones', PULocationID::VARCHAR,
        sum(total_revenue::DECIMAL(30, 2))::DOUBLE AS revenue
    FROM zone_metrics GROUP BY PULocationID, ROLLUP (pickup_month)
    QUALIFY row_number() OVER (PARTITION BY pickup_month ORDER BY revenue DESC, PULocationID) <= 15
)
SELECT coalesce(pickup_month, 'All') AS selection, panel, label, value FROM panels
