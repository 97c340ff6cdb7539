WITH every_trip AS (
    SELECT date_trunc('month', pickup)::DATE AS pickup_month, drop_off_neighborhood AS borough,
        passenger_count, tip_amount
    FROM featured WHERE source = 'both'
    UNION ALL
    SELECT date_trunc('month', lpep_pickup_datetime)::DATE,
        string_split(do_location_address, ',')[1], passenger_count, tip_amount
    FROM enriched_archive
),
leaders AS (
    SELECT pickup_month AS month, borough
    FROM every_trip
    GROUP BY pickup_month, borough
    QUALIFY rank() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC) = 1
)
SELECT
    pickup_month,
    count(*) AS trips,
    avg(passenger_count) AS avg_passengers,
    avg(tip_amount) AS avg_tip,
    (SELECT list(borough ORDER BY borough NULLS LAST) FROM leaders
     WHERE month IS NOT DISTINCT FROM pickup_month) AS top_dropoff_boroughs
FROM every_trip
GROUP BY pickup_month
