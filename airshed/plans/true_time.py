"""Convert hourly history to UTC using the daylight saving time (DST) rules of each document's time zone."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, row_number, when

from airshed.functions.times import HOUR, wall_clock_as_utc
from airshed.operators.frames import union_all
from airshed.operators.latest import latest_per_key
from airshed.schemas import AIR_MEASURES
from airshed.sinks.files import repartition_for_write, write_outputs
from airshed.sources.history import air_defect, hourly_air


def write_utc_hours(air_history: DataFrame, folder: str) -> DataFrame:
    """Write and return `hourly_air`, keeping the latest document's last entry for each station and UTC instant.

    For an ambiguous local time (DST overlap), the first occurrence in a document maps to the earlier instant and
    the rest to the later one. Invalid documents, and entries with an invalid or nonexistent time (DST gap), are
    written to `quarantine` with a `reason`.
    """
    documents = air_history.withColumn(
        "reason", coalesce(air_defect(), when(~_has_known_zone(), "unknown_zone"))
    )
    hours = _with_utc_instants(
        hourly_air(documents.filter("reason IS NULL"), keep=["timezone"])
    )
    valid_hours = hours.filter("reason IS NULL")

    is_first = (
        row_number().over(Window.partitionBy("doc_id", "time").orderBy("pos")) == 1
    )
    instant = when(is_first, col("instant")).otherwise(col("later"))
    disambiguated = valid_hours.filter("later != instant").withColumn(
        "instant", instant
    )
    utc_hours = valid_hours.filter("later = instant").unionByName(disambiguated)
    offset_expr = "unix_seconds(label) - unix_seconds(instant) AS offset_seconds"
    records = utc_hours.selectExpr(
        "station_id",
        "instant",
        "time AS local_time",
        offset_expr,
        "doc_id",
        "pos",
        *AIR_MEASURES,
    )

    validation_results = documents.select(
        "doc_id", "station_id", "reason"
    ), hours.select("doc_id", "station_id", "reason", "pos")
    quarantine = repartition_for_write(
        union_all(validation_results).filter("reason IS NOT NULL")
    )
    deduplicated = latest_per_key(
        records, ["station_id", "instant"], ["doc_id", "pos"]
    ).drop("pos")
    return write_outputs(folder, hourly_air=deduplicated, quarantine=quarantine)[
        "hourly_air"
    ]


def _has_known_zone() -> Column:
    """Check that `timezone` is an IANA name. Spark alone would also accept offsets and abbreviations."""
    zone_names = ", ".join(f"'{name}'" for name in sorted(available_timezones()))
    return expr(
        f"if(timezone IN ({zone_names}), try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, timezone), NULL) IS NOT NULL"
    )


def _with_utc_instants(hours: DataFrame) -> DataFrame:
    """Add the earliest (`instant`) and latest (`later`) UTC instants for local `time`, or a `reason` if none exists."""
    next_day = f"timestamp_seconds(unix_seconds(instant) + {25 * HOUR})"
    next_day_offset = f"unix_seconds(from_utc_timestamp({next_day}, timezone)) - unix_seconds({next_day})"
    is_dst_gap = "from_utc_timestamp(instant, timezone) != label"
    reason = f"CASE WHEN time IS NULL THEN 'bad_time' WHEN {is_dst_gap} THEN 'skipped_time' END"
    return (
        hours.withColumn("label", wall_clock_as_utc("time"))
        .withColumn("instant", expr("to_utc_timestamp(label, timezone)"))
        .withColumn(
            "later",
            expr(f"timestamp_seconds(unix_seconds(label) - ({next_day_offset}))"),
        )
        .withColumn(
            "later",
            expr("if(from_utc_timestamp(later, timezone) = label, later, instant)"),
        )
        .withColumn("reason", expr(reason))
    )
