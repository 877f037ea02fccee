-- uses: silver_trips, zone_hour_heatmap, calendar_dates
WITH hours AS (
    SELECT
        PULocationID, pickup_date, pickup_hour, date_trunc('hour', pickup) AS hour_start,
        count(*) AS trips
    FROM silver_trips
    GROUP BY ALL
)
SELECT
    PULocationID,
    hour_start,
    trips AS total_trips,
    (weekly.total_trips - trips) / (such_days - 1) AS usual_trips,
    (trips - usual_trips) / sqrt(usual_trips + 1) AS spike_score
FROM hours
JOIN calendar_dates USING (pickup_date)
JOIN zone_hour_heatmap AS weekly USING (PULocationID, pickup_dayofweek, pickup_hour)
WHERE spike_score >= 3
