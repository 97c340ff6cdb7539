SELECT * REPLACE (
    nullif(vendor, '') AS vendor,
    nullif(lpep_pickup_datetime, '') AS lpep_pickup_datetime,
    nullif(lpep_dropoff_datetime, '') AS lpep_dropoff_datetime,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    nullif(rate_type, '') AS rate_type,
    nullif(pu_location, '') AS pu_location,
    nullif(do_location, '') AS do_location,
    nullif(payment_type, '') AS payment_type,
    nullif(trip_type, '') AS trip_type)
FROM arrivals
