-- uses: silver_trips
WITH ranked AS (
    SELECT
        pickup_date,
        PULocationID,
        row_number() OVER (
            PARTITION BY pickup_date ORDER BY round(sum(fare), 2) DESC, PULocationID
        )::INT AS revenue_rank,
        count(*) AS total_trips,
        round(sum(fare), 2)::DOUBLE AS total_revenue
    FROM silver_trips
    GROUP BY pickup_date, PULocationID
)
SELECT today.*, yesterday.revenue_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.PULocationID = today.PULocationID AND yesterday.pickup_date = today.pickup_date - 1
WHERE today.revenue_rank <= 15
