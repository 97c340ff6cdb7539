"""The main pipeline and its stages: clean, geocode, enrich and load, report."""
