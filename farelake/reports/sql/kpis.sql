-- uses: daily_metrics
SELECT
    coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
    coalesce(sum(total_revenue::DECIMAL(30, 2)), 0)::DOUBLE AS total_revenue,
    sum(round(100 * avg_fare)) / (100 * count(avg_fare)) AS avg_fare,
    sum(round(100 * avg_distance)) / (100 * count(avg_distance)) AS avg_distance,
    sum(round(100 * avg_tip_pct)) / (100 * count(avg_tip_pct)) AS avg_tip_pct
FROM daily_metrics
