WITH routes AS (
    SELECT
        pu_location_address, do_location_address,
        count(*) AS trips,
        avg(trip_distance) AS avg_km,
        sum(trip_distance) / sum(seconds / 3600) AS speed_kmh
    FROM (
        SELECT *, epoch(lpep_dropoff_datetime - lpep_pickup_datetime) AS seconds
        FROM enriched_archive
    )
    WHERE trip_distance > 0 AND seconds BETWEEN 60 AND 10800
        AND pu_location_address IS NOT NULL AND do_location_address IS NOT NULL
    GROUP BY ALL
)
SELECT
    routes.*,
    2 * 6371 * asin(sqrt(
        sin(radians(d.latitude - p.latitude) / 2) ** 2
        + cos(radians(p.latitude)) * cos(radians(d.latitude))
            * sin(radians(d.longitude - p.longitude) / 2) ** 2)) AS straight_km,
    avg_km / nullif(straight_km, 0) AS detour
FROM routes
LEFT JOIN zones AS p ON p.city = pu_location_address
LEFT JOIN zones AS d ON d.city = do_location_address
