-- uses: daily_metrics
SELECT
    pickup_date::VARCHAR AS "Date",
    format('{:,}', total_trips) AS "Trips",
    format('${:,.0f}', round_even(total_revenue, 0)) AS "Revenue",
    format('${:,.2f}', avg_fare) AS "Avg Fare",
    avg_distance AS "Avg Distance",
    avg_tip_pct AS "Avg Tip %",
    is_weekend AS "Weekend"
FROM daily_metrics
