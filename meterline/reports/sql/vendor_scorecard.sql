SELECT
    pickup_month,
    vendor,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS market_share,
    avg((trip_type = 'Dispatch')::INT) FILTER (trip_type IN ('Dispatch', 'Street-hail'))
        AS dispatch_share,
    avg((store_and_fwd_flag = 'Y')::INT) FILTER (store_and_fwd_flag IN ('Y', 'N'))
        AS forwarded_share,
    avg(tip_amount) AS avg_tip
FROM (SELECT *, date_trunc('month', pickup)::DATE AS pickup_month FROM trips)
GROUP BY pickup_month, vendor
