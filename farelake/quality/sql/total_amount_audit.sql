-- uses: silver_trips
WITH gaps AS (
    SELECT
        VendorID,
        pickup_month,
        list_transform(
            [
                total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                improvement_surcharge, congestion_surcharge, Airport_fee
            ],
            lambda amount: round(try_cast(amount::VARCHAR AS DECIMAL(38, 20)), 2)
        ) AS amounts,
        amounts[1] - list_sum(amounts[2:]) AS gap
    FROM silver_trips
)
SELECT
    VendorID,
    pickup_month,
    count(*) AS total_trips,
    count(*) - count(gap) AS unchecked_trips,
    count(*) FILTER (gap <> 0) AS mismatched_trips,
    sum(greatest(gap, 0))::DOUBLE AS overbilled,
    sum(greatest(-gap, 0))::DOUBLE AS underbilled
FROM gaps
GROUP BY ALL
