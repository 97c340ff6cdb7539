SELECT * FROM archive WHERE tip_amount > 0 AND passenger_count < 7
