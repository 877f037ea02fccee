-- uses: silver_trips
WITH marked AS (
    SELECT
        PULocationID,
        pickup,
        fare,
        pickup > lag(pickup) OVER (PARTITION BY PULocationID ORDER BY pickup) + INTERVAL 15 MINUTE
            AS after_gap
    FROM silver_trips
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY PULocationID ORDER BY pickup) AS spell
    FROM marked
)
SELECT
    PULocationID,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue
FROM numbered
GROUP BY PULocationID, spell
