"""Data quality checks for API fetches, the station registry, sensors and cross-source agreement."""
