SELECT query_text, reply_id, hit_position, longitude, latitude
FROM hits
WHERE longitude BETWEEN -31.75 AND -31.05 AND latitude BETWEEN 44.35 AND 44.85
QUALIFY 1 = row_number() OVER (
    PARTITION BY query_text ORDER BY requested_at DESC, reply_id DESC, hit_position)
