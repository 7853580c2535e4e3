"""Readers for the input tables in a data directory, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import TABLE_SCHEMAS

# By default, a file stream ignores new files that are more than a week older than the newest file it has seen.
NO_FILE_EXPIRY_OPTIONS = {"maxFileAge": "10000000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its new files. By default, a micro-batch reads up to 64 GB."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": 64 << 30}
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **rate_limit, **NO_FILE_EXPIRY_OPTIONS
    )
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
