-- uses: checked_records
WITH differing AS (
    SELECT DISTINCT
        (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID) AS id
    FROM (
        (SELECT * FROM raw_trips EXCEPT ALL SELECT * FROM reissued_trips)
        UNION ALL
        (SELECT * FROM reissued_trips EXCEPT ALL SELECT * FROM raw_trips)
    )
), sides AS (
    SELECT
        VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
        count(*) FILTER (from_table = 'raw') AS old_rows,
        count(*) FILTER (from_table = 'reissued') AS new_rows,
        round(sum(fare) FILTER (from_table = 'raw'), 2)::DOUBLE AS old_fare,
        round(sum(fare) FILTER (from_table = 'reissued'), 2)::DOUBLE AS new_fare
    FROM checked_records
    JOIN differing
        ON id IS NOT DISTINCT FROM (VendorID, pickup, dropoff, PULocationID, DOLocationID)
    WHERE pickup_date BETWEEN '2024-02-12' AND '2024-02-14'
    GROUP BY ALL
)
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
        AS change_type,
    old_rows, new_rows, old_fare, new_fare
FROM sides
