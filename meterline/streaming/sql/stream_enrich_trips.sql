SELECT
    arrival_id,
    p.code AS pu_location,
    d.code AS do_location,
    a.do_location AS do_location_address,
    a.pu_location AS pu_location_address,
    dc.longitude AS do_longitude, dc.latitude AS do_latitude,
    pc.longitude AS pu_longitude, pc.latitude AS pu_latitude
FROM arrivals AS a
LEFT JOIN lowest_codes AS p
    ON p.column_name = 'location' AND p.original_value IS NOT DISTINCT FROM a.pu_location
LEFT JOIN lowest_codes AS d
    ON d.column_name = 'location' AND d.original_value IS NOT DISTINCT FROM a.do_location
LEFT JOIN cached AS pc ON pc.city = a.pu_location
LEFT JOIN cached AS dc ON dc.city = a.do_location
