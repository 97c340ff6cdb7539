SELECT * FROM added_records
