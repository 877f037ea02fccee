-- uses: gold_table_names, gold_layer
SELECT table_name, count(total_trips) AS n_rows
FROM gold_table_names LEFT JOIN gold_layer USING (table_name)
GROUP BY table_name
