"""Readers for remote APIs, raw files and stored tables, plus typed views shared across jobs."""
