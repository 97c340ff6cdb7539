SELECT 'trip_count' AS figure, NULL AS borough, NULL AS day_of_month, NULL AS passenger_count,
    count(*)::DOUBLE AS value
FROM archive
UNION ALL
SELECT 'avg_passengers', NULL, NULL, NULL, avg(passenger_count) FROM archive
UNION ALL
SELECT 'avg_tip', NULL, NULL, NULL, avg(tip_amount) FROM archive
UNION ALL
SELECT 'avg_tip_by_borough', borough, NULL, NULL, avg_tip FROM archive_boroughs
UNION ALL
SELECT 'avg_tip_by_day', NULL, day(lpep_dropoff_datetime), NULL, avg(tip_amount)
FROM archive WHERE lpep_dropoff_datetime IS NOT NULL GROUP BY 3
UNION ALL
SELECT 'top_dropoff_borough', borough, NULL, NULL, trips
FROM archive_boroughs WHERE trips = (SELECT max(trips) FROM archive_boroughs)
UNION ALL
SELECT 'tip_rate_by_passengers', NULL, NULL, passenger_count, tip_percentage
FROM archive_parties WHERE tip_percentage IS NOT NULL
