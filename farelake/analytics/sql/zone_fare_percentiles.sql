-- uses: silver_trips
SELECT
    PULocationID,
    pickup_month,
    len(fares) AS total_trips,
    fares[(50 * len(fares) + 99) // 100] AS p50_fare,
    fares[(90 * len(fares) + 99) // 100] AS p90_fare,
    fares[(99 * len(fares) + 99) // 100] AS p99_fare
FROM (
    SELECT PULocationID, pickup_month, list(fare_amount ORDER BY fare_amount) AS fares
    FROM silver_trips
    GROUP BY ALL
)
