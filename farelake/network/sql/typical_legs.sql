-- uses: silver_trips
WITH places AS (SELECT LocationID FROM zone_lookup WHERE borough IS NOT NULL)
SELECT
    PULocationID AS from_zone,
    DOLocationID AS to_zone,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS direct_seconds
FROM silver_trips
WHERE PULocationID <> DOLocationID
    AND PULocationID IN (SELECT * FROM places)
    AND DOLocationID IN (SELECT * FROM places)
GROUP BY PULocationID, DOLocationID
