SELECT *, lag(lpep_pickup_datetime) OVER (
    PARTITION BY vendor, pu_location, do_location, trip_distance, total_amount, date_range
    ORDER BY lpep_pickup_datetime) AS previous_pickup
FROM (
    SELECT DISTINCT
        vendor, pu_location, do_location, trip_distance, total_amount,
        epoch(d.time - p.time) AS date_range,
        p.time AS lpep_pickup_datetime
    FROM records
    JOIN valid_times AS p ON p.text = records.lpep_pickup_datetime
    JOIN valid_times AS d ON d.text = records.lpep_dropoff_datetime
)
QUALIFY epoch(lpep_pickup_datetime - previous_pickup) <= 120
