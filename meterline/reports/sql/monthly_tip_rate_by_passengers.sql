SELECT *, CASE WHEN passenger_count < 7 AND tipped_trips > 0 THEN 100 * tipped_trips / trips END
    AS tip_percentage
FROM (
    SELECT
        date_trunc('month', pickup)::DATE AS pickup_month,
        passenger_count,
        count(*) AS trips,
        count(*) FILTER (tip_amount > 0) AS tipped_trips
    FROM trips
    GROUP BY ALL
)
