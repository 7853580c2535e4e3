"""File naming convention for the raw zone: `raw/<source>/<source>_<timestamp>.json`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def object_key(source: str, timestamp_text: str) -> Column:
    """Build a document's archive key, relative to its station's folder."""
    return expr(
        f"concat('raw/', {source}, '/', {source}, '_', {timestamp_text}, '.json')"
    )


def matches_any_source(file_name: str, sources: Sequence[str]) -> Column:
    """Return whether the file name matches `<source>_*.json` for any source. Supports predicate pushdown."""
    prefix_condition = " OR ".join(
        f"startswith({file_name}, '{source}_')" for source in sources
    )
    return expr(f"({prefix_condition}) AND endswith({file_name}, '.json')")


def extract_source(file_name: str, sources: Sequence[str]) -> Column:
    """Return the longest source for which the file name matches `<source>_*.json`, or null if none matches."""
    cases = " ".join(
        f"WHEN startswith({file_name}, '{source}_') THEN '{source}'"
        for source in sorted(sources, key=len, reverse=True)
    )
    return expr(f"CASE WHEN NOT endswith({file_name}, '.json') THEN NULL {cases} END")


def extract_timestamp_text(file_name: str, source: str) -> Column:
    """Extract the text between `<source>_` and `.json`, which is the timestamp in a well-formed file name."""
    return expr(
        f"substring({file_name}, length({source}) + 2, length({file_name}) - length({source} || '_.json'))"
    )
