SELECT borough, trips FROM archive_boroughs QUALIFY trips = max(trips) OVER ()
