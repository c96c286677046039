"""Exact and sketch-based spending aggregations by customer, location, type and month."""
