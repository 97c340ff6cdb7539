SELECT column_name, original_value, imputed_value AS position FROM fitted_codes
