SELECT * EXCLUDE (do_longitude, do_latitude, pu_longitude, pu_latitude) FROM enriched_archive
