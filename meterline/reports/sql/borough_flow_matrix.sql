SELECT
    pick_up_neighborhood,
    drop_off_neighborhood,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pick_up_neighborhood) AS origin_share,
    avg(tip_amount) AS avg_tip,
    median(date_range) FILTER (date_range > 0) AS median_seconds
FROM trips
GROUP BY pick_up_neighborhood, drop_off_neighborhood
