SELECT date_trunc('hour', pickup) AS window_start, pick_up_neighborhood AS borough,
    count(*) AS trips, avg(tip_amount) AS avg_tip
FROM timely_trips
GROUP BY ALL
