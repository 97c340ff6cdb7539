SELECT day(lpep_dropoff_datetime) AS day_of_month, avg(tip_amount) AS avg_tip
FROM archive
WHERE lpep_dropoff_datetime IS NOT NULL
GROUP BY ALL
