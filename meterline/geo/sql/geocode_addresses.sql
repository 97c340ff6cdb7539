SELECT
    address,
    query_text,
    coalesce(answers.tries, 3) AS tries,
    CASE
        WHEN answers.tries IS NULL THEN 'failed'
        WHEN longitude IS NULL THEN 'no_result'
        ELSE 'found'
    END AS outcome,
    longitude,
    latitude
FROM addresses LEFT JOIN answers USING (query_text)
WHERE first_seen IS NOT NULL
