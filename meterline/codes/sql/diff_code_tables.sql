SELECT
    column_name, original_value, min(code) AS saved_code, min(imputed_value) AS fitted_code,
    CASE
        WHEN saved_code IS NULL THEN 'added'
        WHEN fitted_code IS NULL THEN 'removed'
        WHEN saved_code = fitted_code THEN 'same'
        ELSE 'moved'
    END AS change
FROM (FROM lowest_codes UNION ALL BY NAME FROM fitted_codes)
WHERE column_name IN ('rate_type', 'location', 'payment_type')
GROUP BY column_name, original_value
