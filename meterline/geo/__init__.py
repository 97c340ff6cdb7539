"""Geocoding, coordinate refreshes and spatial metrics."""
