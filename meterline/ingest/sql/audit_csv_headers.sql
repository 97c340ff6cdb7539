WITH trip_columns AS (SELECT column_name FROM (DESCRIBE raw_trips)),
header_fields AS (
    SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name,
        unnest(raw_names) AS raw_name
    FROM csv_headers
)
SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY file_name, column_name) > 1 THEN 'collision'
    WHEN column_name IN (FROM trip_columns) THEN 'known'
    ELSE 'other'
END AS status
FROM header_fields
UNION ALL
SELECT file_name, NULL, column_name, NULL, 'missing'
FROM csv_headers JOIN trip_columns ON NOT list_contains(names, column_name)
