SELECT pu_location, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY pu_location ORDER BY pickup) AS spell
    FROM (
        SELECT pu_location, pickup,
            epoch(pickup - lag(pickup) OVER (PARTITION BY pu_location ORDER BY pickup)) AS gap
        FROM timely_trips
        WHERE pu_location IS NOT NULL
    )
)
GROUP BY pu_location, spell
HAVING count(*) >= 2
