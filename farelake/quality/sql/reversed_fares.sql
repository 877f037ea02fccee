-- The nth copy of a trip is reversed if there is an nth copy of its reversal.
-- uses: checked_trips
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY VendorID, pickup, dropoff, PULocationID, DOLocationID, fare_amount
    ) AS copy_no
    FROM checked_trips
    WHERE failed_rule_no IS NULL OR fare_amount < 0
), paired AS (
    SELECT trip.pickup_date, trip.fare, reversal.copy_no IS NOT NULL AS reversed
    FROM numbered AS trip
    LEFT JOIN numbered AS reversal
        ON reversal.VendorID IS NOT DISTINCT FROM trip.VendorID
        AND reversal.pickup = trip.pickup AND reversal.dropoff = trip.dropoff
        AND reversal.PULocationID = trip.PULocationID AND reversal.DOLocationID = trip.DOLocationID
        AND reversal.fare_amount = -trip.fare_amount AND reversal.copy_no = trip.copy_no
    WHERE trip.failed_rule_no IS NULL
)
SELECT
    pickup_date,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    count(*) FILTER (reversed) AS reversed_trips,
    round(sum(if(reversed, fare, 0)), 2)::DOUBLE AS reversed_revenue,
    round(sum(if(reversed, 0, fare)), 2)::DOUBLE AS net_revenue
FROM paired
GROUP BY pickup_date
