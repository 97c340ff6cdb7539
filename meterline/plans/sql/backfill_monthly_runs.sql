SELECT
    pickup_month, column_name, original_value,
    row_number() OVER (
        PARTITION BY pickup_month, column_name ORDER BY original_value NULLS LAST
    ) - 1 AS imputed_value,
    count(*) AS uses
FROM (
    SELECT
        date_trunc('month', pickup)::DATE AS pickup_month,
        unnest(['rate_type', 'location', 'location', 'payment_type']) AS column_name,
        unnest([rate_type, pu_location, do_location, payment_type]) AS original_value
    FROM trips
)
GROUP BY pickup_month, column_name, original_value
