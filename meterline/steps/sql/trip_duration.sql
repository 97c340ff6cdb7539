SELECT pickup AS lpep_pickup_datetime, dropoff AS lpep_dropoff_datetime, date_range
FROM featured WHERE source = 'every stored'
