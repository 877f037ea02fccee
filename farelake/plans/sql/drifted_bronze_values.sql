-- Bronze from the published and the legacy trips, without the load time and source file.
WITH converted AS (
    SELECT * REPLACE (
        CASE WHEN RatecodeID = floor(RatecodeID) THEN try_cast(RatecodeID AS BIGINT) END
            AS RatecodeID,
        CASE WHEN passenger_count = floor(passenger_count) THEN try_cast(passenger_count AS BIGINT)
            END AS passenger_count
    )
    FROM legacy_trips
)
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM converted)
