SELECT column_name, original_value FROM fitted_codes
