-- uses: gold_inventory, sorted_gold
SELECT table_name, n_rows, coalesce(row_no, 0) AS row_no, pickup_month, group_key, total_trips
FROM gold_inventory LEFT JOIN (SELECT * FROM sorted_gold WHERE row_no <= 3) USING (table_name)
