"""Batch jobs for ETL and table maintenance."""
