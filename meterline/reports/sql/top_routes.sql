SELECT
    pick_up_neighborhood AS borough,
    row_number() OVER (
        PARTITION BY pick_up_neighborhood ORDER BY count(*) DESC, pu_location, do_location
    ) AS position,
    pu_location, do_location,
    count(*) AS trips,
    avg(tip_amount) AS avg_tip
FROM trips
WHERE pu_location IS NOT NULL AND do_location IS NOT NULL
GROUP BY pick_up_neighborhood, pu_location, do_location
QUALIFY position <= 10
