SELECT
    do_location,
    count(*) AS dropoffs,
    count(*) FILTER (wait <= 3600) AS followed,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT ended.do_location, epoch(begun.pickup - ended.dropoff) AS wait
    FROM (FROM trips WHERE do_location IS NOT NULL AND dropoff IS NOT NULL) AS ended
    ASOF LEFT JOIN trips AS begun
        ON ended.do_location = begun.pu_location AND ended.dropoff < begun.pickup
)
GROUP BY do_location
