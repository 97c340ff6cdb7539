WITH sides AS (
    SELECT * REPLACE (
        if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
        if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
        if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
        if(isnan(extra), NULL, extra) AS extra,
        if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
        if(isnan(total_amount), NULL, total_amount) AS total_amount)
    FROM (
        SELECT *, true AS cleaned FROM coded_trips
        UNION ALL BY NAME SELECT *, false AS cleaned FROM loaded_trips
    )
)
SELECT
    * EXCLUDE (cleaned),
    count(*) FILTER (NOT cleaned) AS copies_before,
    count(*) FILTER (cleaned) AS copies_after
FROM sides
GROUP BY ALL
HAVING copies_before <> copies_after
