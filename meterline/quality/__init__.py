"""Data quality checks for raw trips: invalid values, duplicates, reversals, outliers and drift."""
