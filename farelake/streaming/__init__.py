"""Structured Streaming jobs that incrementally update tables as trip files arrive.

Meter clocks are unreliable and deliveries can be weeks late. A watermark would drop such trips, and
a single record dated years ahead would advance it past all the others, so these jobs do not use
watermarks. State is kept in the output table itself, partitioned by date, and each micro-batch
rewrites only the affected partitions.
"""
