-- uses: checked_records
WITH judged AS (
    SELECT *, (month_ok OR pickup_month = '2024-03') IS TRUE AND list_bool_and(passed[2:]) AS is_valid
    FROM checked_records WHERE from_table = 'feed'
)
SELECT
    delivered_at,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_valid) AS n_rejected,
    if(100 * n_rejected > 12 * n_rows, 'held', 'published') AS status,
    if(status = 'held', 0, n_rows - n_rejected) AS silver_trips,
    if(status = 'held', 0, round(sum(fare) FILTER (is_valid), 2))::DOUBLE AS silver_revenue,
    n_rows - silver_trips AS withheld_rows
FROM judged
GROUP BY delivered_at
