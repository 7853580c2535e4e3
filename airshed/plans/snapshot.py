"""Build snapshots that combine each station's latest air quality with weather from about the same time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from airshed.functions.times import (
    wall_clock_as_utc,
    parse_offset_time,
    parse_wall_clock,
    run_stamp,
)
from airshed.functions.values import null_non_finite, aliased_fields
from airshed.schemas import FEED_POLLUTANTS, SNAPSHOT_AIR_FIELDS, SNAPSHOT_WEATHER
from airshed.sinks.files import write_clean_records, write_run_report
from airshed.sources.documents import (
    AIR_DOCUMENT,
    FEED_DOCUMENT,
    WEATHER_DOCUMENT,
    newest_files,
    with_document,
)
from airshed.sources.polls import WEATHER_TOLERANCE
from airshed.workspace import materialize, run_concurrently


def merge_air_and_weather(file_pairs: DataFrame) -> DataFrame:
    """Merge each station's `air` and `weather` documents into a snapshot, setting `failure` if validation fails.

    Both timestamps are local times labelled as UTC. They share a time zone, so their difference is still correct.
    """
    parsed = _with_parsed_weather(
        with_document(file_pairs, "air_document", "air.content", AIR_DOCUMENT)
    )
    timestamped = parsed.withColumn(
        "air_time", parse_wall_clock("air_document.current.time")
    )
    return null_non_finite(
        timestamped.withColumn("timestamp", wall_clock_as_utc("air_time")).select(
            "station_id",
            _failure_reason("air"),
            expr("air.file_id AS air_id"),
            expr("weather.file_id AS weather_id"),
            "timestamp",
            *aliased_fields(SNAPSHOT_AIR_FIELDS, within="air_document.current"),
            *_weather_within_tolerance(offset_seconds="0"),
        )
    )


def merge_feed_and_weather(file_pairs: DataFrame) -> DataFrame:
    """Merge each station's `feed` and `weather` documents into a snapshot, setting `failure` if validation fails.

    The feed timestamp is a UTC instant, so the local weather time is converted to UTC before comparing them.
    """
    parsed = _with_parsed_weather(
        with_document(file_pairs, "feed_document", "feed.content", FEED_DOCUMENT)
    )
    instant = when(
        expr("feed_document.status = 'ok'"),
        parse_offset_time("feed_document.data.time.iso"),
    )
    timestamped = parsed.withColumn("feed_time", instant).selectExpr(
        "*", "feed_time AS timestamp", "feed_document.data"
    )
    return null_non_finite(
        timestamped.select(
            "station_id",
            _failure_reason(
                "feed", "WHEN NOT feed_document.status <=> 'ok' THEN 'feed_error'"
            ),
            expr(
                "if(schema_of_variant(data.city.name) = 'STRING', string(data.city.name), NULL) AS city"
            ),
            "timestamp",
            "data.aqi",
            *aliased_fields(
                {name: f"{name}.v" for name in FEED_POLLUTANTS}, within="data.iaqi"
            ),
            *_weather_within_tolerance(
                offset_seconds="coalesce(weather_document.utc_offset_seconds, 0)"
            ),
        )
    )


def run_snapshot(files: DataFrame, run_time: datetime, folder: str) -> DataFrame:
    """Build snapshots from each station's latest raw files, write them to `clean/merged_<stamp>` and return them.

    Stations whose latest file is invalid are reported in `reports/merged_failures_<stamp>`. There is no fallback
    to older files, because that would publish stale values as current.
    """
    merged = merge_air_and_weather(newest_files(files, ["air", "weather"])).drop(
        "air_id", "weather_id"
    )
    return _publish_snapshots(merged, "merged", run_stamp(run_time), folder)


def run_feed_snapshot(files: DataFrame, run_time: datetime, folder: str) -> DataFrame:
    """Like `run_snapshot`, but for the station feed, which is written to `feed_merged` because its scale differs."""
    merged = merge_feed_and_weather(newest_files(files, ["feed", "weather"]))
    return _publish_snapshots(merged, "feed_merged", run_stamp(run_time), folder)


def _publish_snapshots(
    merged: DataFrame, dataset: str, stamp: str, folder: str
) -> DataFrame:
    merged = materialize(merged)
    snapshots = merged.filter("failure IS NULL").drop("failure")
    failures = merged.filter("failure IS NOT NULL").select("station_id", "failure")
    run_concurrently(
        merged.sparkSession,
        lambda: write_clean_records(snapshots, folder, dataset, stamp),
        lambda: write_run_report(failures, folder, f"{dataset}_failures", stamp),
    )
    return snapshots


def _with_parsed_weather(file_pairs: DataFrame) -> DataFrame:
    return (
        with_document(
            file_pairs, "weather_document", "weather.content", WEATHER_DOCUMENT
        )
        .withColumn(
            "weather_clock", parse_wall_clock("weather_document.current_weather.time")
        )
        .withColumn("weather_time", wall_clock_as_utc("weather_clock"))
    )


def _failure_reason(source: str, extra_checks: str = "") -> Column:
    """Return the first validation failure for a station's `source` or weather document, or null if both are valid."""
    return expr(f"""CASE WHEN {source} IS NULL THEN 'missing_{source}'
                 WHEN weather IS NULL THEN 'missing_weather'
                 WHEN {source}_document IS NULL THEN 'bad_json_{source}'
                 WHEN weather_document IS NULL THEN 'bad_json_weather'
                 {extra_checks}
                 WHEN {source}_time IS NULL THEN 'bad_time_{source}'
                 WHEN weather_time IS NULL THEN 'bad_time_weather' END AS failure""")


def _weather_within_tolerance(offset_seconds: str) -> list[Column]:
    """Return the weather columns, null unless `weather_time` minus the offset is within tolerance of `timestamp`."""
    gap_seconds = f"abs(unix_seconds(weather_time) - double({offset_seconds}) - unix_seconds(timestamp))"
    weather = expr(
        f"if({gap_seconds} <= {WEATHER_TOLERANCE.total_seconds()}, weather_document.current_weather, NULL)"
    )
    return [weather[name].alias(name) for name in SNAPSHOT_WEATHER]
