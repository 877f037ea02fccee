SELECT count(*) AS n_rows FROM raw_trips
