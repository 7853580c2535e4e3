"""Outage detection for each station's air and weather feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead
from pyspark.sql.window import WindowSpec

from airshed.functions.times import HOUR
from airshed.sinks.scope import FULL_SCOPE, Scope
from airshed.streaming.job import StreamJob

OUTAGE_AFTER_SECONDS = 12 * HOUR

_MICROS = 1_000_000
_LIMIT_US = OUTAGE_AFTER_SECONDS * _MICROS
_FEED = ["source", "station_id"]


class StationOutages(StreamJob):
    """Records every gap of more than twelve hours in a station's air or weather feed in `outages`.

    Ongoing outages are measured up to the latest capture time across all stations, so they are reported before the
    feed resumes. State holds the `spans` between outages rather than individual heartbeats; a late row can shorten,
    split or remove an outage. Each batch recomputes spans for its own stations and only extends the ongoing outages
    of the others.
    """

    inputs = ("air_current", "weather_current")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        feed_ddl = "source string, station_id bigint"
        self.spans = self._keyed_table(
            "spans",
            f"{feed_ddl}, first_us bigint, last_us bigint",
            keys=[*_FEED, "first_us"],
        )
        self.last_heard = self._keyed_table(
            "last_heard", f"{feed_ddl}, last_us bigint", keys=_FEED
        )
        self.outages = self._keyed_table(
            "outages",
            f"{feed_ddl}, silent_since timestamp, resumed_at timestamp, silent_seconds bigint",
            keys=[*_FEED, "silent_since"],
        )

    def prepare(self, air_current: DataFrame, weather_current: DataFrame) -> DataFrame:
        heartbeat_columns = ("station_id", "unix_micros(captured_at) AS seen_us")
        air = air_current.selectExpr("'air' AS source", *heartbeat_columns)
        return air.unionByName(
            weather_current.selectExpr("'weather' AS source", *heartbeat_columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scope = (
            FULL_SCOPE
            if self.last_heard.is_first(batch_id)
            else Scope.of_stations(batch)
        )
        existing_spans = self.spans.read(before=batch_id, scope=scope)
        self.spans.replace(
            batch_id,
            _merge_spans(_aggregate_heartbeat_spans(batch).unionByName(existing_spans)),
            scope,
        )
        spans = self.spans.read(scope=scope)
        self.last_heard.commit(
            batch_id, spans.groupBy(*_FEED).agg(expr("max(last_us) AS last_us"))
        )

        last_heartbeats = self.last_heard.read().selectExpr(
            "*", "bigint(NULL) AS resumed_us"
        )
        with_resume_time = spans.withColumn(
            "resumed_us", lead("first_us").over(_feed_time_window())
        )
        ended = _silences(with_resume_time, col("resumed_us"))
        ongoing = _silences(
            last_heartbeats, last_heartbeats.agg(F.max("last_us")).scalar()
        )
        self.outages.commit(
            batch_id, ended.union(ongoing), withdrawn=self.outages.read(batch_id, scope)
        )

    def result(self) -> DataFrame:
        return self.outages.read()


def _feed_time_window() -> WindowSpec:
    return Window.partitionBy(*_FEED).orderBy("first_us", "last_us")


def _aggregate_heartbeat_spans(heartbeats: DataFrame) -> DataFrame:
    """Aggregate heartbeats into one span per feed and twelve-hour bucket.

    No outage fits inside a bucket, so any feed can safely be reduced to at most two rows per day.
    """
    return (
        heartbeats.groupBy(
            *_FEED, expr(f"seen_us - pmod(seen_us, {_LIMIT_US}) AS slot")
        )
        .agg(expr("min(seen_us) AS first_us"), expr("max(seen_us) AS last_us"))
        .drop("slot")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each feed's spans that overlap or whose gap does not exceed the outage threshold."""
    preceding_window = _feed_time_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        spans.withColumn("heard_until", F.max("last_us").over(preceding_window))
        .withColumn(
            "span",
            count_if(expr(f"first_us - heard_until > {_LIMIT_US}")).over(
                _feed_time_window()
            ),
        )
        .groupBy(*_FEED, "span")
        .agg(expr("min(first_us) AS first_us"), expr("max(last_us) AS last_us"))
        .drop("span")
    )


def _silences(spans: DataFrame, until_us: Column) -> DataFrame:
    """Return the outages between each span's end and `until_us` (the next span's start or the latest capture time)."""
    return (
        spans.withColumn("silent_us", until_us - col("last_us"))
        .filter(f"silent_us > {_LIMIT_US}")
        .selectExpr(
            *_FEED,
            "timestamp_micros(last_us) AS silent_since",
            "timestamp_micros(resumed_us) AS resumed_at",
            f"silent_us DIV {_MICROS} AS silent_seconds",
        )
    )
