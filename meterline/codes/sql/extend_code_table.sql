SELECT *, false AS is_new FROM saved_codes
UNION ALL
SELECT
    column_name,
    original_value,
    row_number() OVER (PARTITION BY column_name ORDER BY imputed_value) + coalesce(
        (SELECT max(s.imputed_value) FROM saved_codes AS s WHERE s.column_name = f.column_name),
        -1),
    true
FROM fitted_codes AS f
WHERE NOT EXISTS (
    FROM saved_codes AS s
    WHERE s.column_name = f.column_name AND s.original_value IS NOT DISTINCT FROM f.original_value)
