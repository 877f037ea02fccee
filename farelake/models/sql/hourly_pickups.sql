-- The demand that forecasts and zone profiles are made from.
-- uses: silver_trips
SELECT PULocationID, date_trunc('hour', pickup) AS hour_start, count(*) AS total_trips
FROM silver_trips
GROUP BY ALL
