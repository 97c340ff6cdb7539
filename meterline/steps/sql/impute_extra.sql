SELECT * REPLACE (coalesce(extra, 0) AS extra) FROM records
