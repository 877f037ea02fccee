-- uses: silver_trips, calendar_dates
WITH grid AS (
    SELECT PULocationID, unnest((SELECT list(pickup_date) FROM calendar_dates)) AS pickup_date
    FROM (SELECT DISTINCT PULocationID FROM silver_trips)
), days AS (
    SELECT PULocationID, pickup_date, count(fare) AS total_trips, coalesce(sum(fare), 0) AS fares
    FROM grid LEFT JOIN silver_trips USING (PULocationID, pickup_date)
    GROUP BY ALL
)
SELECT
    PULocationID,
    pickup_date,
    total_trips,
    round(fares, 2)::DOUBLE AS total_revenue,
    if(pickup_date >= '2024-01-07', round(sum(fares) OVER last_week, 2)::DOUBLE, NULL)
        AS revenue_7d,
    round(sum(fares) OVER this_month, 2)::DOUBLE AS revenue_month_to_date
FROM days
WINDOW
    last_week AS (PARTITION BY PULocationID ORDER BY pickup_date ROWS 6 PRECEDING),
    this_month AS (PARTITION BY PULocationID, month(pickup_date) ORDER BY pickup_date)
