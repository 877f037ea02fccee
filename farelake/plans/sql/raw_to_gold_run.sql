-- uses: silver_trips, gold_table_names, gold_layer
SELECT
    'bronze' AS dataset, count(*) AS n_rows, count(*) AS total_trips, NULL::DOUBLE AS total_revenue
FROM raw_trips
UNION ALL
SELECT 'silver', count(*), count(*), round(sum(fare), 2)::DOUBLE FROM silver_trips
UNION ALL
SELECT
    table_name,
    count(total_trips),
    coalesce(sum(total_trips), 0)::BIGINT,
    sum(total_revenue::DECIMAL(30, 2))::DOUBLE
FROM gold_table_names LEFT JOIN gold_layer USING (table_name)
GROUP BY table_name
