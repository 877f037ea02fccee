-- uses: silver_trips
WITH windows AS (
    SELECT
        PULocationID,
        fare,
        time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM silver_trips
)
SELECT
    PULocationID,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue
FROM windows
GROUP BY PULocationID, window_start
