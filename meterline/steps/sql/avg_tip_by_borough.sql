SELECT borough, avg_tip FROM archive_boroughs
