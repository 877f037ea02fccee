-- uses: zone_metrics
SELECT PULocationID, sum(total_revenue::DECIMAL(30, 2))::DOUBLE AS total_revenue
FROM zone_metrics
GROUP BY PULocationID
ORDER BY 2 DESC, 1
LIMIT 15
