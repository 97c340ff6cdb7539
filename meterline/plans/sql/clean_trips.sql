SELECT * EXCLUDE (source, other_fields, do_location_address, pu_location_address)
FROM encoded
WHERE source = 'stored'
