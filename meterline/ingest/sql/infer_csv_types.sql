WITH evidence AS (
    SELECT file_name, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell, true AS seen
    FROM csv_rows
    WHERE len(fields) = len(names) AND text <> header_text
)
SELECT
    file_name, position, column_name,
    count(*) FILTER (seen AND cell IS NULL) AS missing,
    CASE
        WHEN bool_and(try_cast(cell AS BIGINT) IS NOT NULL AND regexp_full_match(cell, '[+-]?\d+'))
            THEN 'bigint'
        WHEN bool_and(
            cell IS NULL OR regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
    FROM csv_headers
)
LEFT JOIN evidence USING (file_name, position)
GROUP BY file_name, position, column_name
