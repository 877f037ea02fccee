-- uses: zone_metrics
SELECT * FROM zone_metrics
