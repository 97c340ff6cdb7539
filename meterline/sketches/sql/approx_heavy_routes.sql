SELECT pu_location, do_location, count(*) AS estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_records
FROM records
WHERE pu_location IS NOT NULL AND do_location IS NOT NULL
GROUP BY pu_location, do_location
QUALIFY estimate >= 0.002 * total_records
