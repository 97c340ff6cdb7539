SELECT borough, avg_tip FROM archive_boroughs WHERE borough IS DISTINCT FROM 'EWR'
