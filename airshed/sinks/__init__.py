"""Writers for the raw archive, clean datasets, catalog tables and tables that support upserts."""
