SELECT
    vendor,
    sum(copies)::BIGINT AS raw_rows,
    count(*) AS cleaned_rows,
    count(*) FILTER (least(passenger_count, trip_distance, fare_amount, extra, tip_amount,
        total_amount, congestion_surcharge) < 0) AS sign_repaired,
    count(*) FILTER (passenger_count IS NULL) AS passengers_imputed,
    count(*) FILTER (extra IS NULL) AS extras_imputed,
    count(*) - count(DISTINCT (
        lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, rate_type, pu_location,
        do_location, coalesce(abs(passenger_count), 1), abs(trip_distance), abs(fare_amount),
        coalesce(abs(extra), 0), abs(tip_amount), abs(total_amount), payment_type, trip_type
    )) AS made_equal
FROM (SELECT *, count(*) AS copies FROM records GROUP BY ALL)
GROUP BY vendor
