-- uses: silver_trips
SELECT
    borough,
    is_weekend,
    pickup_hour,
    count(*) AS total_trips,
    (quantile_disc(speed_mph, 0.5) - quantile_disc(-speed_mph, 0.5)) / 2 AS median_speed_mph,
    60 * sum(100 * miles)::DOUBLE / sum(100 * duration)::DOUBLE AS overall_speed_mph
FROM silver_trips LEFT JOIN zone_lookup ON LocationID = PULocationID
GROUP BY ALL
