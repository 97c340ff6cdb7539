SELECT passenger_count, trips FROM archive_parties
