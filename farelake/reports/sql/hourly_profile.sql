-- uses: hourly_metrics
SELECT pickup_hour, time_of_day, avg(total_trips) AS total_trips FROM hourly_metrics GROUP BY ALL
