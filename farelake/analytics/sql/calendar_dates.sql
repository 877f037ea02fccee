-- Every date of the accepted months, with how often its day of the week occurs in them.
SELECT
    moment::DATE AS pickup_date,
    (dayofweek(moment) + 1)::INT AS pickup_dayofweek,
    count(*) OVER (PARTITION BY dayofweek(moment)) AS such_days
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-01', INTERVAL 1 DAY) AS days (moment)
