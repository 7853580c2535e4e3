"""Streaming jobs that maintain aggregates of the live polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from airshed.functions.times import DAY, HOUR, utc_date
from airshed.functions.values import mean_columns, aliased_fields
from airshed.operators.blocks import BLOCK_SECONDS, assign_time_blocks
from airshed.operators.frames import union_all
from airshed.schemas import (
    AIR_MEASURES,
    DAY_KEY,
    PARTICULATES,
    SNAPSHOT_AIR_FIELDS,
    SNAPSHOT_DDL,
    SNAPSHOT_WEATHER,
    columns_ddl,
)
from airshed.sources.polls import WEATHER_TOLERANCE, air_polls, weather_polls
from airshed.streaming.job import StreamJob, upsert_latest_polls

_WINDOW_HOURS = DAY // HOUR
_BLOCK_HOURS = BLOCK_SECONDS // HOUR


class LatestConditions(StreamJob):
    """Maintains `conditions`: each station's latest air reading, plus its latest weather if within `WEATHER_TOLERANCE`.

    The state is only one row per station, so it is kept in Spark's built-in streaming aggregation.
    """

    inputs = ("air_current", "weather_current")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"station_id bigint, air_doc_id bigint, weather_doc_id bigint, {SNAPSHOT_DDL}"
        self.conditions = self._keyed_table("conditions", schema, keys=["station_id"])

    def prepare(self, air_current: DataFrame, weather_current: DataFrame) -> DataFrame:
        air = self._as_struct(air_polls(air_current), "air", AIR_MEASURES)
        weather = self._as_struct(
            weather_polls(weather_current), "weather", SNAPSHOT_WEATHER
        )
        latest_aggs = expr("max(air) AS air"), expr("max(weather) AS weather")
        return union_all([air, weather]).groupBy("station_id").agg(*latest_aggs)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.conditions.has_commit(batch_id):
            # Spark saves its state only when the batch is consumed, so a replayed batch must be consumed too.
            batch.write.format("noop").mode("append").save()
            return
        gap_seconds = expr(
            "abs(unix_seconds(air.timestamp) - unix_seconds(weather.timestamp))"
        )
        matched_weather = when(
            gap_seconds <= WEATHER_TOLERANCE.total_seconds(), col("weather")
        )
        updates = batch.filter("air IS NOT NULL").withColumn("weather", matched_weather)
        rows = updates.select(
            "station_id",
            *aliased_fields(
                {
                    "air_doc_id": "air.doc_id",
                    "weather_doc_id": "weather.doc_id",
                    "timestamp": "air.timestamp",
                }
            ),
            *aliased_fields(SNAPSHOT_AIR_FIELDS, within="air"),
            *(f"weather.{name}" for name in SNAPSHOT_WEATHER),
        )
        self.conditions.commit(batch_id, rows)

    def result(self) -> DataFrame:
        return self.conditions.read()

    @staticmethod
    def _as_struct(polls: DataFrame, name: str, measures: Sequence[str]) -> DataFrame:
        """Pack each poll with a valid time into a struct that sorts by `timestamp`, then `doc_id`."""
        fields = ", ".join(("timestamp", "doc_id", *measures))
        return polls.filter("local_time IS NOT NULL").selectExpr(
            "station_id", f"struct({fields}) AS {name}"
        )


class DailyAirWeather(StreamJob):
    """Maintains `daily`: air quality means and min/max temperature for each local day with both air and weather polls.

    A repeated poll replaces the earlier one, which running sums cannot retract. The latest poll for each time is
    therefore upserted into `readings`, and the days affected by a batch are recomputed from that table.
    """

    inputs = ("air_current", "weather_current")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._keyed_table(
            "readings",
            "station_id bigint, is_air boolean, utc_offset_seconds bigint, local_time timestamp_ntz, doc_id bigint, "
            + columns_ddl([*AIR_MEASURES, "temperature"], "double"),
            keys=["station_id", "is_air", "utc_offset_seconds", "local_time"],
            day=expr("CAST(local_time AS DATE)"),
        )
        self.daily = self._keyed_table(
            "daily",
            "station_id bigint, date date, air_readings bigint, weather_readings bigint, "
            + columns_ddl([*AIR_MEASURES, "temp_max", "temp_min"], "double"),
            keys=DAY_KEY,
            day=col("date"),
        )

    def prepare(self, air_current: DataFrame, weather_current: DataFrame) -> DataFrame:
        air = air_polls(air_current).selectExpr("*", "true AS is_air")
        weather = weather_polls(weather_current, ["temperature"]).selectExpr(
            "*", "false AS is_air"
        )
        return (
            union_all([air, weather])
            .filter("local_time IS NOT NULL")
            .select(*self.readings.columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest_polls(self.readings, batch_id, batch)
        daily_stats = (
            self.readings.read(scope=self.readings.touched_by(batch_id))
            .groupBy("station_id", expr("CAST(local_time AS DATE) AS date"))
            .agg(
                expr("count_if(is_air) AS air_readings"),
                expr("count_if(NOT is_air) AS weather_readings"),
                *mean_columns(AIR_MEASURES),
                expr("max(temperature) AS temp_max"),
                expr("min(temperature) AS temp_min"),
            )
        )
        self.daily.commit(
            batch_id, daily_stats.filter("air_readings > 0 AND weather_readings > 0")
        )

    def result(self) -> DataFrame:
        return self.daily.read()


def rolling_day_means(readings: DataFrame, min_readings: int = 18) -> DataFrame:
    """Compute each station's particulate means over 24-hour sliding windows ending on every whole UTC hour.

    Windows with fewer than `min_readings` readings are dropped.
    """
    # Each block has all readings for the windows ending in it, so a reading's 24 exploded copies are never shuffled.
    blocks = assign_time_blocks(readings, "instant", look_back=DAY).repartition(
        "station_id", "block"
    )
    # The range of end times, in epoch hours, of the windows that contain a reading and end in its block.
    window_ranges = blocks.selectExpr(
        "*",
        f"greatest(floor(second / {HOUR}) + 1, block * {_BLOCK_HOURS}) AS first_end",
        f"least(floor(second / {HOUR}) + {_WINDOW_HOURS}, (block + 1) * {_BLOCK_HOURS} - 1) AS last_end",
    )
    return (
        window_ranges.filter("first_end <= last_end")
        .selectExpr(
            "station_id",
            "block",
            *PARTICULATES,
            "explode(sequence(first_end, last_end)) AS end_hour",
        )
        .groupBy("station_id", "block", "end_hour")
        .agg(expr("count(*) AS readings"), *mean_columns(PARTICULATES))
        .filter(f"readings >= {min_readings}")
        .selectExpr(
            "station_id",
            f"timestamp_seconds(end_hour * {HOUR}) AS window_end",
            "readings",
            *PARTICULATES,
        )
    )


class RollingParticulates(StreamJob):
    """Maintains `rolling_day_means` in `windows`, recomputing only the windows around a batch's readings."""

    inputs = ("air_current",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        measures_ddl = columns_ddl(PARTICULATES, "double")
        self.readings = self._keyed_table(
            "readings",
            f"station_id bigint, instant timestamp, doc_id bigint, {measures_ddl}",
            keys=["station_id", "instant"],
            day=utc_date("instant"),
        )
        self.windows = self._keyed_table(
            "windows",
            f"station_id bigint, window_end timestamp, readings bigint, {measures_ddl}",
            keys=["station_id", "window_end"],
            day=utc_date("window_end"),
        )

    def prepare(self, air_current: DataFrame) -> DataFrame:
        return (
            air_polls(air_current, PARTICULATES)
            .filter("instant IS NOT NULL")
            .select(*self.readings.columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest_polls(self.readings, batch_id, batch)
        # A reading affects windows ending on the same day or the next, and those need a one-day lookback.
        affected_scope = self.readings.touched_by(batch_id).widened(later=1)
        windows = rolling_day_means(
            self.readings.read(scope=affected_scope.widened(earlier=1))
        )
        self.windows.commit(
            batch_id, affected_scope.keep(windows, utc_date("window_end"))
        )

    def result(self) -> DataFrame:
        return self.windows.read()
