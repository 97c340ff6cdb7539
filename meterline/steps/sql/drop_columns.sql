SELECT * EXCLUDE (congestion_surcharge) FROM records
