-- uses: gold_layer
SELECT * FROM gold_layer
