"""Geospatial analyses based on the distance between stations."""
