"""Reports that supplement the dashboard: tipping trends, origin-destination flows and demand."""
