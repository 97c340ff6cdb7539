SELECT borough, moment::DATE AS pickup_date, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM (
    SELECT *, sum(change) OVER (PARTITION BY borough ORDER BY moment) AS under_way
    FROM (
        SELECT pick_up_neighborhood AS borough, unnest([pickup, dropoff]) AS moment,
            unnest([1, -1]) AS change
        FROM trips
        WHERE date_range > 0 AND date_range <= 86400
    )
)
WHERE change = 1
GROUP BY ALL
