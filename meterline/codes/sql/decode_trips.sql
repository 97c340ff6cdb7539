SELECT
    a.* EXCLUDE (ordered_through_phone_or_app) REPLACE (
        f.original_value AS store_and_fwd_flag,
        r.original_value AS rate_type,
        p.original_value AS pu_location,
        d.original_value AS do_location,
        y.original_value AS payment_type),
    t.original_value AS trip_type,
    list_count([a.store_and_fwd_flag, a.rate_type, a.pu_location, a.do_location, a.payment_type,
                a.ordered_through_phone_or_app])
    - list_count([f.imputed_value, r.imputed_value, p.imputed_value, d.imputed_value,
                  y.imputed_value, t.imputed_value]) AS orphan_codes
FROM archive AS a
LEFT JOIN saved_codes AS f
    ON f.column_name = 'store_and_fwd_flag' AND f.imputed_value = a.store_and_fwd_flag
LEFT JOIN saved_codes AS r ON r.column_name = 'rate_type' AND r.imputed_value = a.rate_type
LEFT JOIN saved_codes AS p ON p.column_name = 'location' AND p.imputed_value = a.pu_location
LEFT JOIN saved_codes AS d ON d.column_name = 'location' AND d.imputed_value = a.do_location
LEFT JOIN saved_codes AS y ON y.column_name = 'payment_type' AND y.imputed_value = a.payment_type
LEFT JOIN saved_codes AS t
    ON t.column_name = 'ordered_through_phone_or_app'
    AND t.imputed_value = a.ordered_through_phone_or_app
