SELECT
    vendor,
    pickup AS lpep_pickup_datetime,
    dropoff AS lpep_dropoff_datetime,
    * EXCLUDE (source, vendor, pickup, dropoff, other_fields)
FROM timely_trips
