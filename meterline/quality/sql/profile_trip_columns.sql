WITH counts AS (
    SELECT *, count(*) AS rows
    FROM (
        FROM (
            SELECT passenger_count, trip_distance, fare_amount, extra, tip_amount, total_amount,
                congestion_surcharge
            FROM records
        ) UNPIVOT (number FOR column_name IN (*))
        UNION ALL BY NAME
        FROM (
            SELECT vendor, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
                rate_type, pu_location, do_location, payment_type, trip_type
            FROM records
        ) UNPIVOT (text FOR column_name IN (*))
    )
    GROUP BY ALL
)
SELECT
    column_name,
    ((SELECT count(*) FROM records) - coalesce(sum(rows), 0))::BIGINT AS missing,
    count(rows) AS distinct_values,
    CASE WHEN column_type = 'DOUBLE' THEN coalesce(sum(rows) FILTER (number < 0), 0) END::BIGINT
        AS negatives,
    min(number) AS min_value,
    max(number) AS max_value,
    sum(number * rows) / sum(rows) AS mean_value,
    first(number ORDER BY rows DESC, number) AS top_number,
    max(length(text)) AS max_length,
    first(text ORDER BY rows DESC, text) AS top_text
FROM (DESCRIBE raw_trips) LEFT JOIN counts USING (column_name)
GROUP BY column_name, column_type
