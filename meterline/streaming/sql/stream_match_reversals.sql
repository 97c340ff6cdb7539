SELECT
    r.arrival_id AS reversal_id,
    c.arrival_id AS charge_id,
    -r.total_amount AS amount,
    epoch(r.arrived_at - c.arrived_at) AS lag_seconds
FROM arrivals AS r
LEFT JOIN arrivals AS c
    ON c.total_amount = -r.total_amount
    AND c.vendor IS NOT DISTINCT FROM r.vendor
    AND c.lpep_pickup_datetime IS NOT DISTINCT FROM r.lpep_pickup_datetime
    AND c.lpep_dropoff_datetime IS NOT DISTINCT FROM r.lpep_dropoff_datetime
    AND c.pu_location IS NOT DISTINCT FROM r.pu_location
    AND c.do_location IS NOT DISTINCT FROM r.do_location
    AND c.arrived_at BETWEEN r.arrived_at - INTERVAL 48 HOUR AND r.arrived_at + INTERVAL 48 HOUR
WHERE r.total_amount < 0
