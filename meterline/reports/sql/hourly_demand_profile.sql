WITH pickups AS (
    SELECT pick_up_neighborhood AS borough, isodow(pickup) - 1 AS weekday, hour(pickup) AS hour,
        passenger_count
    FROM trips
    WHERE pickup IS NOT NULL AND pu_location IS NOT NULL
),
grid AS (
    SELECT borough, all_trips, slot // 24 AS weekday, slot % 24 AS hour
    FROM (SELECT borough, count(*) AS all_trips, unnest(range(168)) AS slot FROM pickups GROUP BY 1)
)
SELECT
    borough, weekday, hour,
    count(passenger_count) AS trips,
    coalesce(sum(passenger_count), 0) AS passengers,
    count(passenger_count) / all_trips AS share
FROM grid LEFT JOIN pickups USING (borough, weekday, hour)
GROUP BY borough, weekday, hour, all_trips
