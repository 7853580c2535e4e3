"""Publish results for downstream consumers as clean JSON records, monthly partitions or time-sorted files."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from airshed.functions.times import run_stamp
from airshed.schemas import DAILY_DDL, DAILY_MEASURES, DAY_KEY
from airshed.sinks.files import read_clean_records, write_clean_records, write_output
from airshed.workspace import materialize

_COLUMNS = [*DAY_KEY, *DAILY_MEASURES]


def export_json(
    daily_df: DataFrame, run_time: datetime, dataset: str, folder: str
) -> DataFrame:
    """Write daily station rows to `clean/<dataset>_<stamp>` and read them back, including the `record` column."""
    path = write_clean_records(
        daily_df.select(*_COLUMNS), folder, dataset, run_stamp(run_time)
    )
    return read_clean_records(daily_df.sparkSession, path, DAILY_DDL)


def publish_months(
    df: DataFrame,
    destination: str,
    file_format: str = "parquet",
    month: date | None = None,
) -> None:
    """Write daily station rows to `<destination>/month=<first day>`, sorted by station and date within each file.

    Only partitions present in the data are overwritten. Set `month` to any date in a month to publish only that month.
    """
    output_df = df.selectExpr(*_COLUMNS, "trunc(date, 'month') AS month")
    if month is not None:
        output_df = output_df.filter(
            f"date BETWEEN DATE '{month.replace(day=1)}' AND last_day(DATE '{month}')"
        )
    (
        output_df.hint("rebalance", "month")
        .sortWithinPartitions("month", "station_id", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("month")
        .format(file_format)
        .save(destination)
    )


def read_manifest(
    spark: SparkSession, destination: str, file_format: str = "parquet"
) -> DataFrame:
    """Return summary statistics for each monthly partition, computed from the published files."""
    published_df = spark.read.load(
        destination, file_format, f"{DAILY_DDL}, month date", header=True
    )
    return published_df.groupBy("month").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT station_id) AS stations"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("sum(pm10) AS pm10_sum"),
        concat(lit(f"{destination}/month="), "month").alias("location"),
    )


def write_timeline(snapshots: DataFrame, folder: str) -> DataFrame:
    """Write snapshots to `timeline`, sorted so that files cover consecutive time ranges, and read them back."""
    # A global sort samples its input first; without the checkpoint the snapshots would be computed twice.
    return write_output(
        materialize(snapshots).orderBy("timestamp", "station_id", "doc_id"),
        folder,
        "timeline",
    )
