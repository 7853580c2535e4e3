"""Typed views of the current air quality and weather polls.

The services report local wall-clock time, so each poll has three time columns: `local_time` as reported,
`timestamp`, the same value labeled as UTC to match the snapshot table, and `instant`, the actual UTC time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from airshed.functions.times import wall_clock_as_utc, parse_wall_clock, local_to_utc
from airshed.functions.values import null_non_finite
from airshed.operators.frames import with_column_evaluated_once
from airshed.operators.latest import latest_per_key
from airshed.schemas import AIR_MEASURES, SNAPSHOT_WEATHER

# Maximum time difference, in either direction, for matching a weather observation to an air reading.
WEATHER_TOLERANCE = timedelta(hours=6)


def _flatten(
    documents: DataFrame, struct_col: str, measures: Sequence[str]
) -> DataFrame:
    fields = (f"{struct_col}.{name}" for name in ("time", *measures))
    flattened = null_non_finite(
        documents.selectExpr(
            "doc_id", "station_id", "captured_at", "utc_offset_seconds", *fields
        )
    )
    parsed = with_column_evaluated_once(
        flattened, "local_time", parse_wall_clock("time")
    ).drop("time")
    return parsed.withColumns(
        {
            "timestamp": wall_clock_as_utc("local_time"),
            "instant": local_to_utc("local_time", "utc_offset_seconds"),
        }
    )


def air_polls(
    air_current: DataFrame, measures: Sequence[str] = AIR_MEASURES
) -> DataFrame:
    """Flatten each air document into a row. Invalid times and non-finite values become null."""
    return _flatten(air_current, "current", measures)


def weather_polls(
    weather_current: DataFrame, measures: Sequence[str] = SNAPSHOT_WEATHER
) -> DataFrame:
    """Flatten each weather document into a row. Invalid times and non-finite values become null."""
    return _flatten(weather_current, "current_weather", measures)


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`; rows with the same id are exact duplicates."""
    return polls.dropDuplicates(["doc_id"])


def readings(
    polls: DataFrame, time_col: str = "instant", *extra_cols: Column
) -> DataFrame:
    """Return the latest poll per station and non-null `time_col`, since later polls may correct earlier ones."""
    return latest_per_key(
        polls.filter(f"{time_col} IS NOT NULL"),
        ["station_id", time_col],
        ["doc_id"],
        *extra_cols,
    )


def air_readings(
    air_current: DataFrame, measures: Sequence[str] = AIR_MEASURES
) -> DataFrame:
    """Return the latest air poll per station and UTC instant."""
    return readings(air_polls(air_current, measures))


def station_hours(
    air_current: DataFrame, measures: Sequence[str] = AIR_MEASURES
) -> DataFrame:
    """Return the latest poll per station, local `date` and `hour`. The hour repeated when DST ends counts twice."""
    keys = ["station_id", "utc_offset_seconds", "date", "hour"]
    polls = air_polls(air_current, measures).filter("local_time IS NOT NULL")
    polls_with_hour = polls.selectExpr(
        "*", "CAST(local_time AS DATE) AS date", "hour(local_time) AS hour"
    )
    return latest_per_key(
        polls_with_hour.select(*keys, "doc_id", *measures), keys, ["doc_id"]
    )
