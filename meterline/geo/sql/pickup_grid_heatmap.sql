SELECT
    cells_per_degree,
    floor(longitude * cells_per_degree)::INT AS cell_x,
    floor(latitude * cells_per_degree)::INT AS cell_y,
    count(*) AS trips,
    count(DISTINCT pu_location) AS locations,
    avg(tip_amount) AS avg_tip
FROM (SELECT *, unnest([16, 64, 256]) AS cells_per_degree FROM trips)
LEFT JOIN zones ON city = pu_location
GROUP BY ALL
