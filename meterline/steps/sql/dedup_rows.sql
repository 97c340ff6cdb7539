SELECT DISTINCT * FROM records
