"""Fit, reuse, extend, compare and remap category code tables across runs."""
