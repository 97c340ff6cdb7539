SELECT * FROM archive_parties WHERE tip_percentage IS NOT NULL
