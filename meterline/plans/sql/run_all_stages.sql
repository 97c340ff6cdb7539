WITH gazetteer AS (
    FROM cached
    UNION ALL
    SELECT original_value, longitude, latitude
    FROM source_codes
    JOIN answers ON query_text = replace(replace(original_value, ' ', '%20'), '/', ',')
    WHERE source = 'delivered' AND column_name = 'location'
        AND string_split(original_value, ',')[1] <> 'Unknown'
        AND original_value NOT IN (SELECT city FROM cached)
)
SELECT
    encoded.* EXCLUDE (source),
    d.longitude AS do_longitude, d.latitude AS do_latitude,
    p.longitude AS pu_longitude, p.latitude AS pu_latitude
FROM encoded
LEFT JOIN gazetteer AS d ON d.city = do_location_address
LEFT JOIN gazetteer AS p ON p.city = pu_location_address
WHERE source = 'delivered'
