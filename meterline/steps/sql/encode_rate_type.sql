SELECT * REPLACE (dense_rank() OVER (ORDER BY rate_type NULLS LAST) - 1 AS rate_type) FROM records
