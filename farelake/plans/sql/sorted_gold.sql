-- uses: gold_layer
SELECT
    table_name,
    row_number() OVER (
        PARTITION BY table_name
        ORDER BY
            CASE WHEN table_name IN ('hourly_metrics', 'payment_metrics') THEN pickup_month END,
            CASE WHEN table_name IN ('zone_metrics', 'payment_metrics') THEN total_trips END DESC,
            try_cast(group_key AS BIGINT) NULLS FIRST,
            group_key,
            pickup_month
    )::INT AS row_no,
    pickup_month,
    group_key,
    total_trips
FROM gold_layer
