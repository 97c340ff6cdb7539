SELECT passenger_count, tip_percentage FROM archive_parties WHERE tip_percentage IS NOT NULL
