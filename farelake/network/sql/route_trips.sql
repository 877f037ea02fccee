-- The links of the zone graph.
-- uses: silver_trips
SELECT PULocationID, DOLocationID, count(*) AS total_trips FROM silver_trips GROUP BY ALL
