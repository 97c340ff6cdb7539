SELECT *, CASE
    WHEN charges = 0 THEN 'orphan' WHEN charges = reversals THEN 'cancelled' ELSE 'unbalanced'
END AS status
FROM (
    SELECT
        vendor, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location, do_location,
        abs(total_amount) AS amount,
        count(*) FILTER (total_amount > 0) AS charges,
        count(*) FILTER (total_amount < 0) AS reversals
    FROM distinct_records
    GROUP BY ALL
)
WHERE reversals > 0
