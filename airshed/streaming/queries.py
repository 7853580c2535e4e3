"""Entry points that run each streaming job in a new folder, process all available input and return its output table.

To update a table incrementally, create the job with a persistent folder and either restart it or leave it running. The
final tables do not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.streaming.alerts import PollutionAlerts
from airshed.streaming.conditions import (
    DailyAirWeather,
    LatestConditions,
    RollingParticulates,
)
from airshed.streaming.ingest import (
    AirIngest,
    HistoryUpsert,
    IncrementalEtl,
    SnapshotUpsert,
)
from airshed.streaming.outages import StationOutages
from airshed.workspace import new_run_folder


def stream_air_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate air polls and route them as on time, late or having an invalid time.

    Delivery is at least once, so duplicates are dropped however late they arrive. A poll is `late` if it was captured
    more than six hours after its event time; `future` and `bad_time` polls are quarantined.
    """
    return AirIngest(spark, new_run_folder(spark, "air-ingest")).catch_up(data_dir)


def stream_incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot row for every raw air file, joined to the nearest weather reading within six hours.

    The batch snapshot reads only the latest files, so it misses any others that arrived between two runs.
    This stream loads them all.
    """
    return IncrementalEtl(spark, new_run_folder(spark, "incremental-etl")).catch_up(
        data_dir
    )


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean snapshot files into a table with one row per station and time.

    A rewritten snapshot replaces the earlier version instead of adding a duplicate row; `copies` counts how many
    times it was received.
    """
    return SnapshotUpsert(spark, new_run_folder(spark, "snapshot-upsert")).catch_up(
        data_dir
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert backfill and incremental documents into the daily table as they arrive.

    A day appears as soon as either its air or its weather data is available. `air_doc_id` and `weather_doc_id`
    identify the source documents of the air and weather columns.
    """
    return HistoryUpsert(spark, new_run_folder(spark, "history-upsert")).catch_up(
        data_dir
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station's latest air reading to its latest weather reading, for a live display.

    Readings are ordered by event time, so an older poll that arrives late has no effect. The weather columns are null
    when the two readings are more than six hours apart.
    """
    return LatestConditions(spark, new_run_folder(spark, "latest-conditions")).catch_up(
        data_dir
    )


def stream_daily_air_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily air quality means and minimum and maximum temperatures from the two live feeds.

    This provides each station's aggregates for today without waiting for tomorrow's history. Repeated polls of the
    same event time are deduplicated, keeping the latest values.
    """
    return DailyAirWeather(spark, new_run_folder(spark, "daily-air-weather")).catch_up(
        data_dir
    )


def stream_rolling_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's particulate means over a 24-hour window that slides hourly.

    Particulate limits are defined on 24-hour means, so this reveals a developing exceedance before the day ends. A
    window requires at least 18 readings.
    """
    return RollingParticulates(
        spark, new_run_folder(spark, "rolling-particulates")
    ).catch_up(data_dir)


def stream_pollution_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that open when a station's air quality becomes poor and close once it is fair again.

    An AQI above 60 opens an alert and only an AQI of 40 or less closes it. This hysteresis prevents a new alert
    every hour when the AQI fluctuates around one threshold.
    """
    return PollutionAlerts(spark, new_run_folder(spark, "pollution-alerts")).catch_up(
        data_dir
    )


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of more than twelve hours in each station's feeds, including ongoing ones.

    Any document counts as a heartbeat. For an ongoing outage, `resumed_at` is null and the duration is
    measured up to the latest capture time across all stations.
    """
    return StationOutages(spark, new_run_folder(spark, "station-outages")).catch_up(
        data_dir
    )
