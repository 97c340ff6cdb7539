SELECT address AS city, first_seen, tries IS NOT NULL AS answered, longitude, latitude
FROM addresses LEFT JOIN answers USING (query_text)
WHERE first_seen IS NOT NULL AND address NOT IN (SELECT city FROM cached)
