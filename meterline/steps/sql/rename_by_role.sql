SELECT DISTINCT
    pu_location AS pu_location_address,
    do_location AS do_location_address,
    d.longitude AS do_longitude, d.latitude AS do_latitude,
    p.longitude AS pu_longitude, p.latitude AS pu_latitude
FROM records
LEFT JOIN cached AS d ON d.city = do_location
LEFT JOIN cached AS p ON p.city = pu_location
