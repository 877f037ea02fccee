-- The exact figures that the sample estimates, and what their standard errors follow from.
-- uses: silver_trips
SELECT
    pickup_month,
    count(*) AS total_trips,
    sum(fare_amount) AS fares,
    sum(fare_amount * fare_amount) AS squared_fares
FROM silver_trips
GROUP BY pickup_month
