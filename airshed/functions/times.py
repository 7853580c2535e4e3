"""Strict parsing of the APIs' date and time strings, and conversions independent of the session time zone.

Spark's casts accept many formats and its pattern parser is slow, so each parser checks the exact format with
a regular expression and leaves calendar validation to `try_cast`. Invalid input yields null.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, when

HOUR = 3_600
DAY = 24 * HOUR
MAX_UTC_OFFSET = 18 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse(
    text: Column | str, pattern: str, data_type: str, normalized: Column | None = None
) -> Column:
    text = expr(text) if isinstance(text, str) else text
    parsed = (text if normalized is None else normalized).try_cast(data_type)
    return when(rlike(text, lit(rf"\A{pattern}\z")), parsed)


def parse_date(text: Column | str) -> Column:
    """Parse a string like `2025-03-01` as a date."""
    return _parse(text, _DATE_PATTERN, "date")


def parse_wall_clock(text: Column | str) -> Column:
    """`2025-03-01T10:00` as a timestamp without a zone."""
    return _parse(text, _MINUTE_PATTERN, "timestamp_ntz")


def parse_offset_time(text: Column | str) -> Column:
    """`2025-03-01T10:00:00+01:00` or `2025-03-01T09:00:00Z` as an instant."""
    return _parse(text, _MINUTE_PATTERN + r":\d\d(Z|[+-]\d\d:\d\d)", "timestamp")


def parse_record_time(text: Column | str) -> Column:
    """Parse a string like `2025-03-01T09:00:00.000Z`, the format used in clean records, as a timestamp."""
    return _parse(text, _MINUTE_PATTERN + r":\d\d\.\d{3}Z", "timestamp")


def parse_stamp(text: str) -> Column:
    """Parse a string like `2025-03-01_09-00`, the UTC format used in file names, as a timestamp."""
    iso_text = expr(
        f"concat(left({text}, 10), 'T', replace(right({text}, 5), '-', ':'), ':00Z')"
    )
    return _parse(text, _DATE_PATTERN + r"_\d\d-\d\d", "timestamp", iso_text)


def wall_clock_as_utc(timestamp_ntz: str) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return expr(f"timestamp_seconds(CAST({timestamp_ntz} - {_EPOCH} AS BIGINT))")


def local_to_utc(local_time: str, offset_seconds: str) -> Column:
    """Convert a local time to UTC. Return null if the UTC offset is missing or out of range."""
    return expr(
        f"CASE WHEN {offset_seconds} BETWEEN -{MAX_UTC_OFFSET} AND {MAX_UTC_OFFSET} "
        f"THEN timestamp_seconds(CAST({local_time} - {_EPOCH} AS BIGINT) - {offset_seconds}) END"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT))"
    )


def format_stamp(timestamp: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd_HH-mm` in UTC. The resulting strings sort chronologically."""
    utc_time = f"{_EPOCH} + INTERVAL 1 SECOND * unix_seconds({timestamp})"
    return expr(f"translate(left(CAST({utc_time} AS STRING), 16), ' :', '_-')")


def in_utc(run_time: datetime) -> datetime:
    """Convert a run time to UTC. A naive datetime is treated as UTC, never as the host's local time."""
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def run_date(run_time: datetime) -> date:
    """Return the UTC date of a run."""
    return in_utc(run_time).date()


def day_before(run_time: datetime) -> date:
    """Return the last complete UTC day before a run."""
    return run_date(run_time) - timedelta(days=1)


def run_stamp(run_time: datetime) -> str:
    """Return the UTC timestamp string used to name a run's outputs."""
    return in_utc(run_time).strftime("%Y-%m-%d_%H-%M")
