-- uses: checked_records
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
    passenger_count, fare_amount, tip_amount, tip_pct, from_table = 'reissued' AS reissued
FROM checked_records AS trip
WHERE failed_rule_no IS NULL AND (
    from_table = 'reissued' OR from_table = 'raw' AND NOT EXISTS (
        SELECT * FROM reissued_trips AS correction
        WHERE correction.VendorID IS NOT DISTINCT FROM trip.VendorID
            AND correction.tpep_pickup_datetime = trip.pickup
            AND correction.tpep_dropoff_datetime = trip.dropoff
            AND correction.PULocationID = trip.PULocationID
            AND correction.DOLocationID = trip.DOLocationID
    )
)
