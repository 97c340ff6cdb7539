SELECT *, count(*) AS copies FROM records GROUP BY ALL HAVING copies > 1
