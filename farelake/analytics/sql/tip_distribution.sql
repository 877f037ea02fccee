-- uses: silver_trips
WITH banded AS (
    SELECT
        payment_label,
        CASE
            WHEN tip_pct IS NULL OR NOT isfinite(tip_pct) THEN 'missing'
            WHEN tip_pct < 0 THEN 'negative'
            WHEN tip_pct = 0 THEN 'zero'
            WHEN tip_pct >= 50 THEN '50+'
            ELSE concat(5 * floor(tip_pct / 5)::INT, '-', 5 * floor(tip_pct / 5)::INT + 5)
        END AS tip_band,
        count(*) AS total_trips
    FROM silver_trips
    GROUP BY ALL
)
SELECT *, 100 * total_trips / sum(total_trips) OVER (PARTITION BY payment_label) AS share_pct
FROM banded
