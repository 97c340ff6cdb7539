WITH cells AS (
    SELECT arrival_id, unnest(range(6)) AS place,
        unnest(['store_and_fwd_flag', 'rate_type', 'pu_location', 'do_location', 'payment_type',
                'ordered_through_phone_or_app']) AS name,
        unnest([store_and_fwd_flag, rate_type, pu_location, do_location, payment_type, trip_type])
            AS value
    FROM arrivals
)
SELECT
    arrival_id,
    min(code) FILTER (place = 0) AS store_and_fwd_flag,
    min(code) FILTER (place = 1) AS rate_type,
    min(code) FILTER (place = 2) AS pu_location,
    min(code) FILTER (place = 3) AS do_location,
    min(code) FILTER (place = 4) AS payment_type,
    min(code) FILTER (place = 5) AS ordered_through_phone_or_app,
    coalesce(list(name ORDER BY place) FILTER (value IS NOT NULL AND code IS NULL), [])
        AS unseen_columns
FROM cells
LEFT JOIN lowest_codes
    ON column_name = regexp_replace(name, '^(pu|do)_', '')
    AND original_value IS NOT DISTINCT FROM value
GROUP BY arrival_id
