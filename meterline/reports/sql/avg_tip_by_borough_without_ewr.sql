SELECT borough AS drop_off_city, avg_tip,
    row_number() OVER (ORDER BY borough NULLS LAST) AS position
FROM archive_boroughs
WHERE borough IS DISTINCT FROM 'EWR'
