"""Typed view of the station feed, the second air quality provider."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from airshed.functions.times import parse_date, parse_offset_time
from airshed.functions.values import null_non_finite
from airshed.operators.frames import with_column_evaluated_once
from airshed.schemas import FEED_POLLUTANTS
from airshed.sources.polls import readings, deduplicate_polls


def feed_polls(station_feed: DataFrame) -> DataFrame:
    """Flatten each feed document into a row. `instant` and the local `date` are null for errors and invalid times.

    The time is parsed from `time.iso`. `time.v` is ignored because it is local time encoded as epoch seconds.
    """
    flattened = station_feed.selectExpr(
        "doc_id",
        "station_id",
        "captured_at",
        "status",
        "data.time.iso AS time",
        "data.city.name AS city",
        "data.dominentpol AS dominant_pollutant",
        "data.aqi",
        *(
            f"try_element_at(data.iaqi, '{name}').v AS {name}"
            for name in FEED_POLLUTANTS
        ),
        "data.forecast.daily AS forecasts",
    )
    instant = when(expr("status = 'ok'"), parse_offset_time("time"))
    parsed = with_column_evaluated_once(null_non_finite(flattened), "instant", instant)
    return parsed.withColumn(
        "date", expr("if(instant IS NULL, NULL, try_cast(left(time, 10) AS DATE))")
    )


def feed_readings(station_feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the latest valid poll for each station and instant."""
    return readings(
        feed_polls(station_feed).select("station_id", "instant", "doc_id", *columns)
    )


def unnest_forecasts(polls: DataFrame) -> DataFrame:
    """Explode `forecasts` into one row per entry, with its lead time from the poll's local `date`."""
    entries = (
        polls.selectExpr(
            "doc_id",
            "station_id",
            "date AS issue_date",
            "explode(forecasts) AS (variable, entries)",
        )
        .selectExpr(
            "doc_id",
            "station_id",
            "issue_date",
            "variable",
            "posexplode(entries) AS (pos, entry)",
        )
        .withColumn("day", parse_date("entry.day"))
    )
    return null_non_finite(
        entries.selectExpr(
            "doc_id",
            "variable",
            "pos",
            "station_id",
            "issue_date",
            "day",
            "date_diff(`day`, issue_date) AS lead_days",
            *(f"entry.{name} AS {name}_value" for name in ("avg", "min", "max")),
        )
    )


def all_forecasts(station_feed: DataFrame) -> DataFrame:
    """Apply `unnest_forecasts` to all valid feed documents, deduplicated by `doc_id`."""
    polls = (
        feed_polls(station_feed)
        .filter("instant IS NOT NULL")
        .select("doc_id", "station_id", "date", "forecasts")
    )
    return unnest_forecasts(deduplicate_polls(polls))
