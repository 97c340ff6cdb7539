"""Trip ingestion and export: CSV deliveries, CSV exports, table loads and feed merges."""
