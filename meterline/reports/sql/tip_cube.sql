SELECT
    grouping(pick_up_neighborhood, weekend, week_number, payment_type) AS rolled_up,
    pick_up_neighborhood, weekend, week_number, payment_type,
    count(*) AS trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    avg(tip_amount) AS avg_tip
FROM trips
GROUP BY CUBE (pick_up_neighborhood, weekend, week_number, payment_type)
HAVING count(*) > 0
