SELECT
    column_name,
    value,
    count(*) FILTER (arrival_id IS NULL) AS stored_rows,
    count(arrival_id) AS arrived_rows,
    stored_rows / (SELECT nullif(count(*), 0) FROM records) AS stored_share,
    arrived_rows / (SELECT nullif(count(*), 0) FROM arrivals) AS arrived_share
FROM all_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    vendor, store_and_fwd_flag, rate_type, pu_location, do_location, payment_type, trip_type))
GROUP BY column_name, value
