SELECT *, true AS from_cache FROM cached
UNION ALL
SELECT address, longitude, latitude, false
FROM addresses JOIN answers USING (query_text)
WHERE is_stored AND address NOT IN (SELECT city FROM cached)
