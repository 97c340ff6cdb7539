FROM cached
UNION ALL
SELECT address, longitude, latitude
FROM addresses JOIN answers USING (query_text)
WHERE first_seen IS NOT NULL AND address NOT IN (SELECT city FROM cached)
