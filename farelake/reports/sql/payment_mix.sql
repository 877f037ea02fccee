-- uses: silver_trips
SELECT
    payment_label,
    count(*) AS total_trips,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS share_pct,
    round(sum(100 * tip_rate)::DOUBLE / count(tip_rate)) / 100 AS avg_tip_pct
FROM silver_trips
GROUP BY payment_label
