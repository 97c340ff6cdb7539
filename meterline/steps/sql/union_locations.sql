SELECT pu_location AS address FROM records UNION SELECT do_location FROM records
