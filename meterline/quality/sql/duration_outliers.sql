SELECT
    pu_location, do_location, pickup AS lpep_pickup_datetime, date_range,
    quantile_cont(date_range, 0.25) OVER route AS q1,
    quantile_cont(date_range, 0.75) OVER route AS q3
FROM trips
WHERE pu_location IS NOT NULL AND do_location IS NOT NULL AND date_range IS NOT NULL
WINDOW route AS (PARTITION BY pu_location, do_location)
QUALIFY count(*) OVER route >= 8
    AND (date_range < q1 - 3 * (q3 - q1) OR date_range > q3 + 3 * (q3 - q1))
