-- uses: daily_metrics
WITH hundredths AS (
    SELECT
        coalesce(sum(total_trips), 0)::BIGINT AS trips,
        coalesce(sum(round(100 * total_revenue)), 0) AS revenue,
        avg(round(100 * avg_fare)) AS fare,
        avg(round(100 * avg_distance)) AS distance,
        avg(round(100 * avg_tip_pct)) AS tip_rate
    FROM daily_metrics
)
SELECT
    format('{:,}', trips) AS total_trips,
    format('${:,.0f}', round_even(revenue / 100, 0)) AS total_revenue,
    format('${:,.2f}', round_even(fare, 0) / 100) AS avg_fare,
    format('{:,.2f} mi', round_even(distance, 0) / 100) AS avg_distance,
    format('{:,.1f}%', round_even(tip_rate / 10, 0) / 10) AS avg_tip_pct
FROM hundredths
