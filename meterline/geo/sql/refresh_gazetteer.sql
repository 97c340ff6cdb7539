SELECT
    wanted.city,
    coalesce(fresh.longitude, old.longitude) AS longitude,
    coalesce(fresh.latitude, old.latitude) AS latitude,
    CASE
        WHEN old.city IS NULL THEN 'inserted'
        WHEN query_text IS NULL THEN 'kept'
        WHEN fresh.longitude = old.longitude AND fresh.latitude = old.latitude THEN 'kept'
        ELSE 'updated'
    END AS action
FROM (SELECT city FROM cached UNION SELECT address FROM addresses WHERE is_stored) AS wanted
LEFT JOIN cached AS old ON old.city = wanted.city
LEFT JOIN newest_points AS fresh ON query_text = replace(replace(wanted.city, ' ', '%20'), '/', ',')
WHERE old.city IS NOT NULL OR query_text IS NOT NULL
