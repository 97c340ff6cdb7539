SELECT * REPLACE (
    abs(passenger_count) AS passenger_count,
    abs(trip_distance) AS trip_distance,
    abs(fare_amount) AS fare_amount,
    abs(extra) AS extra,
    abs(tip_amount) AS tip_amount,
    abs(total_amount) AS total_amount,
    abs(congestion_surcharge) AS congestion_surcharge)
FROM records
