FROM fixed_codes UNION ALL FROM fitted_codes
