-- uses: silver_trips
WITH leaving AS (
    SELECT PULocationID AS zone_id, date_trunc('hour', pickup) AS hour_start, count(*) AS n
    FROM silver_trips GROUP BY ALL
), arriving AS (
    SELECT DOLocationID AS zone_id, date_trunc('hour', dropoff) AS hour_start, count(*) AS n
    FROM silver_trips GROUP BY ALL
)
SELECT
    zone_id,
    hour_start,
    coalesce(leaving.n, 0) AS pickups,
    coalesce(arriving.n, 0) AS dropoffs,
    dropoffs - pickups AS net_flow,
    sum(net_flow) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS day_balance
FROM leaving FULL JOIN arriving USING (zone_id, hour_start)
