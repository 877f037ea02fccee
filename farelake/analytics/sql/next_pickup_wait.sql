-- uses: silver_trips
WITH arrivals AS (
    SELECT DOLocationID, date_trunc('second', dropoff) AS arrived FROM silver_trips
), departures AS (
    SELECT DISTINCT PULocationID, date_trunc('second', pickup) AS departed FROM silver_trips
)
SELECT
    DOLocationID,
    hour(arrived)::INT AS dropoff_hour,
    count(*) AS dropoffs,
    count(*) - count(departed) AS unmatched,
    sum(date_diff('second', arrived, departed))::DOUBLE / count(departed) AS avg_wait_seconds,
    max(date_diff('second', arrived, departed)) AS max_wait_seconds
FROM arrivals ASOF LEFT JOIN departures ON PULocationID = DOLocationID AND departed >= arrived
GROUP BY ALL
