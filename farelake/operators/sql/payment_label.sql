-- uses: checked_trips
SELECT payment_type, payment_label FROM checked_trips
