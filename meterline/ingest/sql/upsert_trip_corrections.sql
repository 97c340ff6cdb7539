SELECT
    * EXCLUDE (arrival_id, arrived_at),
    arrival_id,
    CASE
        WHEN arrival_id IS NULL THEN 'kept'
        WHEN bool_or(arrival_id IS NULL) OVER trip THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM all_records
WINDOW trip AS (
    PARTITION BY vendor, lpep_pickup_datetime, lpep_dropoff_datetime, pu_location, do_location)
QUALIFY rank() OVER (trip ORDER BY arrived_at DESC NULLS LAST, arrival_id DESC) = 1
