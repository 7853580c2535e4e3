"""Registry of the queries that run over a data folder and of the streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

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

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("plans", "quality", "reports", "geo", "models", "streaming")

STREAMS = {
    "air-ingest": AirIngest,
    "incremental-etl": IncrementalEtl,
    "snapshot-upsert": SnapshotUpsert,
    "history-upsert": HistoryUpsert,
    "latest-conditions": LatestConditions,
    "daily-air-weather": DailyAirWeather,
    "rolling-particulates": RollingParticulates,
    "pollution-alerts": PollutionAlerts,
    "station-outages": StationOutages,
}


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"airshed.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in discover_queries(package).items()
    }
