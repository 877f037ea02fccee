-- uses: gold_layer, sorted_gold
SELECT gold.*
FROM gold_layer AS gold
JOIN sorted_gold AS numbered
    ON numbered.table_name = gold.table_name
    AND numbered.pickup_month = gold.pickup_month
    AND numbered.group_key IS NOT DISTINCT FROM gold.group_key
WHERE row_no <= if(gold.table_name IN ('payment_metrics', 'weekday_metrics'), 20, 5)
