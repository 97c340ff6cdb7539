SELECT
    dropoff::DATE AS dropoff_date,
    drop_off_neighborhood AS borough,
    count(*) FILTER (source = 'both') AS trips,
    count(*) FILTER (source = 'both' AND tip_amount > 0) AS tipped_trips,
    count(*) FILTER (source = 'both') - count(*) FILTER (source = 'stored') AS added_trips,
    avg(tip_amount) FILTER (source = 'both') AS avg_tip
FROM featured
WHERE source IN ('both', 'stored')
GROUP BY ALL
