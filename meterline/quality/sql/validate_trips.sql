SELECT records.*, [rule FOR rule IN [
    CASE WHEN p.time IS NULL THEN 'bad_pickup_time' END,
    CASE WHEN d.time IS NULL THEN 'bad_dropoff_time' END,
    CASE WHEN d.time < p.time THEN 'negative_duration' END,
    CASE WHEN coalesce(pu_location, '') = '' OR coalesce(do_location, '') = ''
        THEN 'missing_location' END,
    CASE WHEN store_and_fwd_flag NOT IN ('N', 'Y') THEN 'unmapped_flag' END,
    CASE WHEN trip_type NOT IN ('Street-hail', 'Dispatch') THEN 'unmapped_trip_type' END
] IF rule IS NOT NULL] AS failed_rules
FROM records
LEFT JOIN valid_times AS p ON p.text = lpep_pickup_datetime
LEFT JOIN valid_times AS d ON d.text = lpep_dropoff_datetime
WHERE len(failed_rules) > 0
