SELECT pickup AS lpep_pickup_datetime, weekend FROM featured WHERE source = 'every stored'
