SELECT address, query_text FROM addresses WHERE is_stored
