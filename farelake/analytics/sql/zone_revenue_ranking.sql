-- uses: silver_trips
WITH totals AS (
    SELECT PULocationID, count(*) AS total_trips, round(sum(100 * fare))::BIGINT AS cents
    FROM silver_trips
    GROUP BY PULocationID
)
SELECT
    PULocationID,
    zone_name,
    borough,
    total_trips,
    cents / 100 AS total_revenue,
    (row_number() OVER best_first)::INT AS revenue_rank,
    100 * cents / nullif(sum(cents) OVER (), 0) AS share_pct,
    100 * sum(cents) OVER best_first / nullif(sum(cents) OVER (), 0) AS cumulative_pct
FROM totals LEFT JOIN zone_lookup ON LocationID = PULocationID
WINDOW best_first AS (ORDER BY cents DESC, PULocationID)
