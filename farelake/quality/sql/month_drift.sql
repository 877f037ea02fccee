-- uses: measure_values
WITH shares AS (
    SELECT
        *,
        count(*) FILTER (pickup_month = '2024-01') OVER so_far
            / nullif(count(*) FILTER (pickup_month = '2024-01') OVER whole, 0) AS share_before,
        count(*) FILTER (pickup_month = '2024-02') OVER so_far
            / nullif(count(*) FILTER (pickup_month = '2024-02') OVER whole, 0) AS share_after
    FROM measure_values
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY value)
), measures AS (
    SELECT unnest(['trip_distance', 'fare_amount', 'trip_duration_min', 'speed_mph', 'tip_pct'])
        AS measure
)
SELECT
    measure,
    count(*) FILTER (pickup_month = '2024-01') AS n_before,
    count(*) FILTER (pickup_month = '2024-02') AS n_after,
    avg(value) FILTER (pickup_month = '2024-01') AS mean_before,
    avg(value) FILTER (pickup_month = '2024-02') AS mean_after,
    max(abs(share_before - share_after)) AS max_gap
FROM measures LEFT JOIN shares USING (measure)
GROUP BY measure
