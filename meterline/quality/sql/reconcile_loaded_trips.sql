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
    lpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (cleaned) AS cleaned_rows,
    count(*) FILTER (NOT cleaned) AS loaded_rows,
    coalesce(sum(passenger_count) FILTER (cleaned), 0) AS cleaned_passenger_count,
    coalesce(sum(passenger_count) FILTER (NOT cleaned), 0) AS loaded_passenger_count,
    coalesce(sum(trip_distance) FILTER (cleaned), 0) AS cleaned_trip_distance,
    coalesce(sum(trip_distance) FILTER (NOT cleaned), 0) AS loaded_trip_distance,
    coalesce(sum(fare_amount) FILTER (cleaned), 0) AS cleaned_fare_amount,
    coalesce(sum(fare_amount) FILTER (NOT cleaned), 0) AS loaded_fare_amount,
    coalesce(sum(extra) FILTER (cleaned), 0) AS cleaned_extra,
    coalesce(sum(extra) FILTER (NOT cleaned), 0) AS loaded_extra,
    coalesce(sum(tip_amount) FILTER (cleaned), 0) AS cleaned_tip_amount,
    coalesce(sum(tip_amount) FILTER (NOT cleaned), 0) AS loaded_tip_amount,
    coalesce(sum(total_amount) FILTER (cleaned), 0) AS cleaned_total_amount,
    coalesce(sum(total_amount) FILTER (NOT cleaned), 0) AS loaded_total_amount,
    CASE
        WHEN loaded_rows = 0 THEN 'not_loaded'
        WHEN cleaned_rows = 0 THEN 'only_loaded'
        WHEN cleaned_rows <> loaded_rows THEN 'count_differs'
        WHEN greatest(
            abs(cleaned_passenger_count - loaded_passenger_count),
            abs(cleaned_trip_distance - loaded_trip_distance),
            abs(cleaned_fare_amount - loaded_fare_amount),
            abs(cleaned_extra - loaded_extra),
            abs(cleaned_tip_amount - loaded_tip_amount),
            abs(cleaned_total_amount - loaded_total_amount)
        ) > 0.005 THEN 'sum_differs'
        ELSE 'match'
    END AS status
FROM sides
GROUP BY pickup_date
