-- uses: silver_trips
WITH events AS (
    SELECT pickup AS moment, 1 AS change FROM silver_trips
    UNION ALL
    SELECT dropoff, -1 FROM silver_trips
    UNION ALL
    SELECT *, 0 FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 HOUR)
), levels AS (
    SELECT moment, sum(change) OVER (ORDER BY moment)::BIGINT AS under_way FROM events
)
SELECT
    date_trunc('hour', moment) AS hour_start,
    arg_min(under_way, moment) AS trips_at_start,
    max(under_way) AS peak_trips
FROM levels
WHERE moment < '2024-03-01'
GROUP BY hour_start
