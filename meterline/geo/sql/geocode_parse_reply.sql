SELECT
    reply_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'invalid'
        WHEN longitude IS NULL THEN 'no_result'
        ELSE 'found'
    END AS outcome,
    longitude,
    latitude
FROM reply_bodies LEFT JOIN reply_points USING (reply_id)
