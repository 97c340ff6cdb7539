SELECT pickup AS lpep_pickup_datetime, week_number FROM featured WHERE source = 'every stored'
