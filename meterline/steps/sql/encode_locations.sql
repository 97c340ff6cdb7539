SELECT records.* REPLACE (p.imputed_value AS pu_location, d.imputed_value AS do_location)
FROM records
JOIN fitted_codes AS p
    ON p.column_name = 'location' AND p.original_value IS NOT DISTINCT FROM pu_location
JOIN fitted_codes AS d
    ON d.column_name = 'location' AND d.original_value IS NOT DISTINCT FROM do_location
