"""Reports on pollution over time and by weather condition."""
