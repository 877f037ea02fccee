-- uses: silver_trips
WITH trips AS (
    SELECT *, sum(100 * fare) OVER (PARTITION BY pickup_month) AS month_cents FROM silver_trips
), ends AS (
    SELECT PULocationID AS LocationID, 'from' AS direction, * FROM trips
    UNION ALL
    SELECT DOLocationID, 'to', * FROM trips
)
SELECT
    LocationID,
    zone_name,
    direction,
    pickup_month,
    count(*) AS total_trips,
    round(sum(fare), 2)::DOUBLE AS total_revenue,
    round(sum(100 * fare)::DOUBLE / count(fare)) / 100 AS avg_fare,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct,
    100 * sum(100 * fare)::DOUBLE / max(month_cents)::DOUBLE AS revenue_share_pct
FROM ends JOIN zone_lookup USING (LocationID)
WHERE service_zone = 'Airport'
GROUP BY ALL
