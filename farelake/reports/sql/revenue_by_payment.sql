-- uses: labelled_payments
SELECT
    payment_label,
    sum(revenue)::DOUBLE AS total_revenue,
    round(sum(1000000 * revenue) / nullif(sum(sum(100 * revenue)) OVER (), 0)::DOUBLE) / 100
        AS share_pct
FROM labelled_payments
GROUP BY payment_label
