SELECT * REPLACE (CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS store_and_fwd_flag)
FROM records
