-- uses: silver_trips, calendar_dates
WITH days AS (
    SELECT PULocationID, unnest(range(1, 8))::INT AS pickup_dayofweek
    FROM (SELECT DISTINCT PULocationID FROM silver_trips)
), grid AS (
    SELECT *, unnest(range(24))::INT AS pickup_hour
    FROM days
    JOIN (SELECT DISTINCT pickup_dayofweek, such_days FROM calendar_dates) USING (pickup_dayofweek)
)
SELECT
    PULocationID,
    pickup_dayofweek,
    pickup_hour,
    count(fare) AS total_trips,
    coalesce(round(sum(fare), 2), 0)::DOUBLE AS total_revenue,
    count(fare) / max(such_days) AS trips_per_day
FROM grid LEFT JOIN silver_trips USING (PULocationID, pickup_dayofweek, pickup_hour)
GROUP BY ALL
