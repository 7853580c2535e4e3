"""Alerts that open when a station's air quality becomes poor and close only once it is fair again.

Closing readings split a station's time series into runs with at most one alert each. Runs are first aggregated
within weekly blocks into fragments, which are then merged across block boundaries. No task holds a whole series,
and a late reading, however old, makes the stream reread only that reading's week and merge only that station's
fragments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_if, expr, last

from airshed.operators.blocks import (
    block_start_date,
    assign_time_blocks,
    assign_run_ids,
)
from airshed.schemas import INDEX_BANDS
from airshed.sinks.scope import FULL_SCOPE, Scope
from airshed.sources.polls import air_polls
from airshed.streaming.job import StreamJob, upsert_latest_polls


def alert_fragments(
    readings: DataFrame,
    open_threshold: int = INDEX_BANDS["moderate"],
    close_threshold: int = INDEX_BANDS["fair"],
) -> DataFrame:
    """Aggregate readings into fragments, one per run (`stretch`) within each station and block.

    An AQI above `open_threshold` opens an alert; one at or below `close_threshold` closes it. `unclear` counts a
    fragment's readings before the closing one, and `since_opening` counts those from its first poor reading onward.
    Fragments that neither contain an alert nor touch a block boundary are dropped.
    """
    running_window = (
        Window.partitionBy("station_id", "block")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = (
        assign_time_blocks(readings.filter("european_aqi IS NOT NULL"), "instant")
        .selectExpr(
            "*",
            f"european_aqi > {open_threshold} AS poor",
            f"european_aqi <= {close_threshold} AS clear",
        )
        .withColumns(
            {
                "stretch": count_if("clear").over(running_window) - expr("int(clear)"),
                "alerting": last(
                    expr("if(poor OR clear, poor, NULL)"), ignorenulls=True
                ).over(running_window),
            }
        )
    )
    return (
        flagged.groupBy("station_id", "block", "stretch")
        .agg(
            expr("min(instant) AS first_instant"),
            expr("min(instant) FILTER (WHERE poor) AS opened_at"),
            expr("max(instant) FILTER (WHERE clear) AS closed_at"),
            expr("count_if(NOT clear) AS unclear"),
            expr("count_if(alerting) AS since_opening"),
            expr("max(european_aqi) AS peak_aqi"),
        )
        .filter("opened_at IS NOT NULL OR stretch = 0 OR closed_at IS NULL")
    )


def alerts_of(fragments: DataFrame) -> DataFrame:
    """Merge fragments into one row per alert: `opened_at`, `closed_at` (null while open), `readings` and `peak_aqi`."""
    runs = assign_run_ids(
        fragments,
        ["station_id"],
        "first_instant",
        opens=expr("stretch > 0"),
        closes=expr("closed_at IS NOT NULL"),
    )
    run_window = Window.partitionBy("station_id", "run").orderBy("first_instant")
    already_open = (
        count("opened_at").over(run_window.rowsBetween(Window.unboundedPreceding, -1))
        > 0
    )
    return (
        runs.withColumn("already_open", already_open)
        .groupBy("station_id", "run")
        .agg(
            expr("min(opened_at) AS opened_at"),
            expr("max(closed_at) AS closed_at"),
            expr("sum(if(already_open, unclear, since_opening)) AS readings"),
            expr("max(peak_aqi) AS peak_aqi"),
        )
        .filter("opened_at IS NOT NULL")
        .drop("run")
    )


class PollutionAlerts(StreamJob):
    """Maintains every station's alerts in `alerts`. A late or corrected poll can shift or retract an alert."""

    inputs = ("air_current",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self._keyed_table(
            "readings",
            "station_id bigint, instant timestamp, doc_id bigint, european_aqi bigint",
            keys=["station_id", "instant"],
            day=block_start_date("instant"),
        )
        self.fragments = self._keyed_table(
            "fragments",
            "station_id bigint, first_instant timestamp, stretch bigint, opened_at timestamp, closed_at timestamp, "
            "unclear bigint, since_opening bigint, peak_aqi bigint",
            keys=["station_id", "first_instant"],
            day=block_start_date("first_instant"),
        )
        self.alerts = self._keyed_table(
            "alerts",
            "station_id bigint, opened_at timestamp, closed_at timestamp, readings bigint, peak_aqi bigint",
            keys=["station_id", "opened_at"],
        )

    def prepare(self, air_current: DataFrame) -> DataFrame:
        return (
            air_polls(air_current, ["european_aqi"])
            .filter("instant IS NOT NULL")
            .select(*self.readings.columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest_polls(self.readings, batch_id, batch)
        week_scope = self.readings.touched_by(batch_id)
        stale_fragments = self.fragments.read(before=batch_id, scope=week_scope)
        self.fragments.commit(
            batch_id,
            alert_fragments(self.readings.read(scope=week_scope)),
            withdrawn=stale_fragments,
        )
        station_scope = (
            week_scope
            if week_scope is FULL_SCOPE
            else Scope.of_stations(week_scope.wanted)
        )
        self.alerts.replace(
            batch_id, alerts_of(self.fragments.read(scope=station_scope)), station_scope
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
