WITH moves AS (
    SELECT column_name, imputed_value AS old,
        dense_rank() OVER (PARTITION BY column_name ORDER BY original_value NULLS LAST) - 1 AS new
    FROM (FROM saved_codes UNION ALL BY NAME SELECT column_name, original_value FROM fitted_codes)
)
SELECT * REPLACE (
    (SELECT new FROM moves WHERE column_name = 'rate_type' AND old = rate_type) AS rate_type,
    (SELECT new FROM moves WHERE column_name = 'location' AND old = pu_location) AS pu_location,
    (SELECT new FROM moves WHERE column_name = 'location' AND old = do_location) AS do_location,
    (SELECT new FROM moves WHERE column_name = 'payment_type' AND old = payment_type)
        AS payment_type)
FROM archive
