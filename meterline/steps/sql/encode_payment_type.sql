SELECT * REPLACE (dense_rank() OVER (ORDER BY payment_type NULLS LAST) - 1 AS payment_type)
FROM records
