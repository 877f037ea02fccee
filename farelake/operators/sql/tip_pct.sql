-- uses: checked_trips
SELECT tip_amount, fare_amount, tip_pct FROM checked_trips
