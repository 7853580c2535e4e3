"""Join air readings to weather readings by station and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.times import parse_wall_clock
from airshed.functions.values import aliased_fields
from airshed.operators.asof import asof_join, bracket_join
from airshed.operators.frames import union_all
from airshed.schemas import SNAPSHOT_AIR_FIELDS, SNAPSHOT_TYPES, SNAPSHOT_WEATHER
from airshed.sinks.files import repartition_for_write, write_output
from airshed.sources.polls import (
    WEATHER_TOLERANCE,
    air_polls,
    weather_polls,
    deduplicate_polls,
)


def with_nearest_weather(
    air: DataFrame, weather: DataFrame, tie_break: str
) -> DataFrame:
    """As-of join each air row to the station's `weather` row nearest to `timestamp`, within `WEATHER_TOLERANCE`."""
    return asof_join(
        air,
        weather,
        keys=["station_id"],
        time="timestamp",
        tie_break=tie_break,
        tolerance=WEATHER_TOLERANCE,
    )


def build_poll_snapshots(
    air_current: DataFrame, weather_current: DataFrame
) -> DataFrame:
    """Return one snapshot per air document with a valid timestamp, joined to the nearest weather reading."""
    air = air_polls(air_current).filter("local_time IS NOT NULL")
    air = deduplicate_polls(
        air.select(
            "doc_id", "station_id", "timestamp", *aliased_fields(SNAPSHOT_AIR_FIELDS)
        )
    )
    weather = weather_polls(weather_current).selectExpr(
        "station_id", "timestamp", "doc_id AS weather_doc_id", *SNAPSHOT_WEATHER
    )
    matched = with_nearest_weather(air, weather, tie_break="weather_doc_id")
    return matched.select("doc_id", "station_id", "weather_doc_id", *SNAPSHOT_TYPES)


def match_polls_to_weather(
    air_current: DataFrame, weather_current: DataFrame, folder: str
) -> DataFrame:
    """Report documents with invalid timestamps in `bad_times` and return the result of `build_poll_snapshots`."""
    write_output(
        repartition_for_write(
            find_polls_with_invalid_times(air_current, weather_current)
        ),
        folder,
        "bad_times",
    )
    return build_poll_snapshots(air_current, weather_current)


def find_polls_with_invalid_times(
    air_current: DataFrame, weather_current: DataFrame
) -> DataFrame:
    """Return documents whose timestamp is missing or unparseable, with the raw time string."""
    sources = (
        ("air", air_current, "current"),
        ("weather", weather_current, "current_weather"),
    )
    raw_times = union_all(
        documents.selectExpr(
            f"'{source}' AS source", "doc_id", "station_id", f"{struct_col}.time"
        )
        for source, documents, struct_col in sources
    )
    return raw_times.filter(parse_wall_clock("time").isNull())


def interpolate_temperature(
    air_current: DataFrame, weather_current: DataFrame
) -> DataFrame:
    """Linearly interpolate a temperature for each air document from the preceding and following weather readings."""
    air = (
        air_polls(air_current, [])
        .filter("local_time IS NOT NULL")
        .select("doc_id", "station_id", "timestamp")
    )
    weather = weather_polls(weather_current, ["temperature"]).select(
        "station_id", "timestamp", "doc_id", "temperature"
    )
    bracketed = bracket_join(
        deduplicate_polls(air),
        weather,
        keys=["station_id"],
        time="timestamp",
        tie_break="doc_id",
        tolerance=WEATHER_TOLERANCE,
    ).selectExpr(
        "*",
        "before.doc_id AS before_doc_id",
        "after.doc_id AS after_doc_id",
        "int((unix_seconds(timestamp) - unix_seconds(before.timestamp)) DIV 60) AS minutes_before",
        "int((unix_seconds(after.timestamp) - unix_seconds(timestamp)) DIV 60) AS minutes_after",
    )
    weight = "try_divide(minutes_before, minutes_before + minutes_after)"
    temperature = expr(
        f"before.temperature + if(minutes_before = 0, 0, (after.temperature - before.temperature) * {weight})"
    )
    return bracketed.withColumn("temperature", temperature).drop("before", "after")
