-- uses: silver_trips
SELECT
    PULocationID,
    count(*) FILTER (pickup_month = '2024-01') AS trips_before,
    count(*) FILTER (pickup_month = '2024-02') AS trips_after,
    round(sum(if(pickup_month = '2024-01', fare, 0)), 2)::DOUBLE AS revenue_before,
    round(sum(if(pickup_month = '2024-02', fare, 0)), 2)::DOUBLE AS revenue_after,
    (revenue_after / 29) / nullif(revenue_before / 31, 0) AS daily_revenue_ratio
FROM silver_trips
GROUP BY PULocationID
