-- The bronze layer without the load time and source file, which differ from run to run.
-- uses: sink_partitioned
SELECT * FROM sink_partitioned
