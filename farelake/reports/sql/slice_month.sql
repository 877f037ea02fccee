-- uses: gold_layer
SELECT * FROM gold_layer WHERE pickup_month = '2024-02'
