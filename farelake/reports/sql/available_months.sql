-- uses: daily_metrics
SELECT DISTINCT pickup_month FROM daily_metrics
