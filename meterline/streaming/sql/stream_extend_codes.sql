WITH first_sightings AS (
    FROM (
        SELECT arrived_at, arrival_id, unnest(range(4)) AS place,
            unnest(['rate_type', 'location', 'location', 'payment_type']) AS column_name,
            unnest([rate_type, pu_location, do_location, payment_type]) AS original_value
        FROM arrivals
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY column_name, original_value ORDER BY arrived_at, arrival_id, place)
)
SELECT *, NULL AS first_arrival_id FROM saved_codes
UNION ALL
SELECT
    column_name,
    original_value,
    row_number() OVER (PARTITION BY column_name ORDER BY arrived_at, arrival_id, place) + coalesce(
        (SELECT max(s.imputed_value) FROM saved_codes AS s WHERE s.column_name = f.column_name),
        -1),
    arrival_id
FROM first_sightings AS f
WHERE NOT EXISTS (
    FROM saved_codes AS s
    WHERE s.column_name = f.column_name AND s.original_value IS NOT DISTINCT FROM f.original_value)
