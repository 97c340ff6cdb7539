SELECT count(*) AS trip_count FROM archive
