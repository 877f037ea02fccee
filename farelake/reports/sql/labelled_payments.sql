-- The revenue of the payment gold table, with each code's label.
-- uses: silver_trips
SELECT payment_type, payment_label, pickup_month, round(sum(fare), 2) AS revenue
FROM silver_trips
GROUP BY ALL
