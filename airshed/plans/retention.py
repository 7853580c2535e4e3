"""Move expired raw files from the live zone to cold storage.

Both zones are commit-based tables (see `airshed.sinks.commits`). A moved file is logically deleted from the live table
immediately; its storage is reclaimed once that table is compacted and its `superseded_folders` are removed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2

from airshed.functions.times import in_utc, utc_date
from airshed.operators.frames import join_null_safe, join_group_aggregates, union_all
from airshed.operators.latest import latest_per_key
from airshed.plans.raw_zone import with_source_and_stamp
from airshed.sinks.commits import AppendTable, KeyedTable

_FILE_KEY = ["station_id", "file_name"]
_FILE_VERSION_KEY = [*_FILE_KEY, "file_id", "sha256"]
_FILE_DDL = "station_id bigint, file_name string, file_id bigint, modified_at timestamp, content string"


def live_zone_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the live zone table, which holds the files that the transforms read."""
    return KeyedTable(spark, location, _FILE_DDL, _FILE_KEY)


def cold_zone_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the cold storage table, which holds each moved file in full with the time of the run that moved it."""
    return AppendTable(
        spark,
        location,
        f"{_FILE_DDL}, stamp timestamp, moved_at timestamp",
        day=utc_date("stamp"),
    )


def land_files(files: DataFrame, live_location: str) -> None:
    """Upsert raw files into the live zone, keeping the latest version per station and file name."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return latest_per_key(df.select(*live_table.columns), _FILE_KEY, ["file_id"])

    live_table = live_zone_table(files.sparkSession, live_location)
    live_table.merge(
        live_table.next_number(), get_latest_versions(files), get_latest_versions
    )


def move_expired_files(
    spark: SparkSession,
    run_time: datetime,
    retention_period: timedelta,
    live_location: str,
    cold_location: str,
) -> None:
    """Move files whose `stamp` is more than `retention_period` before `run_time` to cold storage.

    The latest file per station and source is always retained. A file is deleted from the live zone only after its cold
    copy has been read back and its checksum verified. Repeating or resuming a run never copies a file twice.
    """
    live_table = live_zone_table(spark, live_location)
    cold_table = cold_zone_table(spark, cold_location)
    live_files = with_source_and_stamp(live_table.read())
    latest_names = live_files.groupBy("station_id", "source").agg(
        F.max("file_name").alias("newest_name")
    )
    expired_files = live_files.filter(
        col("stamp") < lit(in_utc(run_time) - retention_period)
    )
    files_to_move = _with_checksum(
        join_group_aggregates(
            expired_files, latest_names, ["station_id", "source"]
        ).filter("file_name < newest_name")
    )

    date_scope = cold_table.scope_of(files_to_move)
    files_to_copy = join_null_safe(
        files_to_move,
        _with_checksum(cold_table.read(scope=date_scope)).select(*_FILE_VERSION_KEY),
        _FILE_VERSION_KEY,
        "left_anti",
    )
    cold_table.commit(
        cold_table.next_number(),
        files_to_copy.withColumn("moved_at", lit(in_utc(run_time))),
    )
    verified_files = join_null_safe(
        files_to_move,
        _with_checksum(cold_table.read(scope=date_scope)).select(*_FILE_VERSION_KEY),
        _FILE_VERSION_KEY,
        "left_semi",
    )
    live_table.commit(
        live_table.next_number(),
        files_to_move.limit(0),
        withdrawn=verified_files.withColumn("content", lit(None)),
    )


def build_file_inventory(
    spark: SparkSession, live_location: str, cold_location: str
) -> DataFrame:
    """List every stored file with its `zone`, `moved_at` timestamp and content checksum."""
    tables_by_zone = {
        "live": live_zone_table(spark, live_location),
        "cold": cold_zone_table(spark, cold_location),
    }
    files = union_all(
        _with_checksum(table.read()).withColumn("zone", lit(zone))
        for zone, table in tables_by_zone.items()
    )
    return files.select(*_FILE_KEY, "file_id", "zone", "moved_at", "sha256")


def _with_checksum(files: DataFrame) -> DataFrame:
    return files.withColumn("sha256", sha2("content", 256))
