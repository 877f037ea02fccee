SELECT unnest(
    ['hourly_metrics', 'daily_metrics', 'zone_metrics', 'payment_metrics', 'weekday_metrics']
) AS table_name
