WITH open_ends AS (
    SELECT
        *,
        CASE WHEN do_longitude + do_latitude IS NULL
            AND string_split(do_location_address, ',')[1] <> 'Unknown'
            THEN replace(replace(do_location_address, ' ', '%20'), '/', ',') END AS do_request,
        CASE WHEN pu_longitude + pu_latitude IS NULL
            AND string_split(pu_location_address, ',')[1] <> 'Unknown'
            THEN replace(replace(pu_location_address, ' ', '%20'), '/', ',') END AS pu_request
    FROM enriched_archive
)
SELECT
    lpep_pickup_datetime, lpep_dropoff_datetime, do_location_address, pu_location_address,
    coalesce(d.longitude, do_longitude) AS do_longitude,
    coalesce(d.latitude, do_latitude) AS do_latitude,
    coalesce(p.longitude, pu_longitude) AS pu_longitude,
    coalesce(p.latitude, pu_latitude) AS pu_latitude,
    list_count([d.query_text, p.query_text]) AS filled_ends
FROM open_ends
LEFT JOIN newest_points AS d ON d.query_text = do_request
LEFT JOIN newest_points AS p ON p.query_text = pu_request
WHERE filled_ends > 0
