SELECT * FROM fitted_codes WHERE column_name = 'location'
