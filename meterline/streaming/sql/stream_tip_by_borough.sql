SELECT drop_off_neighborhood AS borough, count(*) AS trips, avg(passenger_count) AS avg_passengers,
    avg(tip_amount) AS avg_tip
FROM featured
WHERE source = 'arrived'
GROUP BY ALL
