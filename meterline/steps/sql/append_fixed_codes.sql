FROM fixed_codes UNION ALL FROM fitted_codes WHERE column_name = 'location'
