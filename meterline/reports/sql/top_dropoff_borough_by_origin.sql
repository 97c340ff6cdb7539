SELECT
    pu_location,
    drop_off_neighborhood AS borough,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pu_location) AS share
FROM trips
GROUP BY pu_location, drop_off_neighborhood
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY pu_location)
