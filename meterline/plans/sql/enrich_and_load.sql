SELECT * FROM enriched_archive
