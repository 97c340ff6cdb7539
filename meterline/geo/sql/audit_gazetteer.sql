WITH usage AS (
    SELECT address, count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (
        SELECT unnest([pu_location, do_location]) AS address, unnest([true, false]) AS is_pickup
        FROM trips
        UNION ALL
        SELECT city, NULL FROM cached
    )
    WHERE address IS NOT NULL
    GROUP BY address
),
entries AS (
    SELECT *, (
        SELECT count(*) FROM cached AS other
        WHERE other.city <> c.city AND other.longitude = c.longitude AND other.latitude = c.latitude
    ) AS others
    FROM cached AS c
)
SELECT
    address,
    CASE
        WHEN string_split(address, ',')[1] = 'Unknown' THEN 'unknown'
        WHEN city IS NULL THEN 'absent'
        WHEN longitude IS NULL OR latitude IS NULL THEN 'no_point'
        WHEN city NOT IN (SELECT city FROM zones) THEN 'outside'
        WHEN others > 0 THEN 'shared'
        ELSE 'ok'
    END AS status,
    coalesce(others, 0) AS sharing,
    pickups,
    dropoffs
FROM usage LEFT JOIN entries ON city = address
