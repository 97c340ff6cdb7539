SELECT * FROM archive_parties
