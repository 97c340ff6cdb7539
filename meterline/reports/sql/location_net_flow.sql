SELECT *, (sum(dropoffs - pickups) OVER (
    PARTITION BY location, hour_start::DATE ORDER BY hour_start))::BIGINT AS balance
FROM (
    SELECT location, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (
        SELECT pu_location AS location, pickup AS moment, true AS is_pickup FROM trips
        UNION ALL
        SELECT do_location, dropoff, false FROM trips
    )
    WHERE location IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
