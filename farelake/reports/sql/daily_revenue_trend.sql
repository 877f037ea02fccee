-- uses: daily_metrics
SELECT pickup_date, total_revenue, is_weekend FROM daily_metrics
