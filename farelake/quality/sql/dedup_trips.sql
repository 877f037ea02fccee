SELECT *, count(*) AS copies FROM raw_trips GROUP BY ALL
