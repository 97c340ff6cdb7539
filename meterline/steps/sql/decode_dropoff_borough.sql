SELECT
    * EXCLUDE (pu_location_address, do_longitude, do_latitude, pu_longitude, pu_latitude),
    string_split(do_location_address, ',')[1] AS drop_off_city
FROM enriched_archive
