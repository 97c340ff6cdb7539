WITH points AS (
    FROM reply_points
    WHERE longitude BETWEEN -31.75 AND -31.05 AND latitude BETWEEN 44.35 AND 44.85
),
near AS (
    SELECT reply_id, city AS zone, 2 * 6371 * asin(sqrt(
        sin(radians(z.latitude - p.latitude) / 2) ** 2
        + cos(radians(p.latitude)) * cos(radians(z.latitude))
            * sin(radians(z.longitude - p.longitude) / 2) ** 2)) AS distance_km
    FROM points AS p JOIN zones AS z ON abs(z.latitude - p.latitude) < 0.1
    WHERE distance_km <= 2
    QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY distance_km, city) = 1
)
SELECT reply_id, query_text, zone, distance_km FROM points LEFT JOIN near USING (reply_id)
