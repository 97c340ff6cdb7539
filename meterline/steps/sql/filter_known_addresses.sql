SELECT address FROM addresses WHERE is_stored
