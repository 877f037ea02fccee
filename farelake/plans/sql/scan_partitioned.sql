-- uses: sink_partitioned
SELECT * FROM sink_partitioned WHERE pickup_month IN ('2024-01', '2024-02')
