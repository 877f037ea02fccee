-- uses: hourly_metrics
SELECT
    avg(total_trips) FILTER (pickup_hour BETWEEN 17 AND 20) AS peak_trips,
    avg(total_trips) FILTER (pickup_hour BETWEEN 2 AND 4) AS trough_trips,
    peak_trips / trough_trips AS peak_ratio
FROM hourly_metrics
