-- uses: checked_trips, silver_trips
SELECT 'bronze' AS layer, pickup_month, count(*) AS n_rows FROM checked_trips GROUP BY pickup_month
UNION ALL
SELECT 'silver', pickup_month, count(*) FROM silver_trips GROUP BY pickup_month
