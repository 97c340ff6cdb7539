SELECT lpep_dropoff_datetime, day(lpep_dropoff_datetime) AS day_of_month FROM archive
