"""Raw archive that stores every accepted document unchanged under `raw/source=<source>/stamp=<stamp>`.

Within a partition, documents from all stations share Parquet files to avoid the small files problem.
Each row has an `object_key` that identifies the document within its station's folder.
"""

from __future__ import annotations

from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, url_encode

from airshed.functions.names import object_key
from airshed.operators.frames import create_empty_df
from airshed.workspace import glob_paths

# `writes` counts the documents received for the same key; only the last one is stored.
_FILE_COLUMNS = {
    "station_id": "bigint",
    "object_key": "string",
    "start_date": "date",
    "end_date": "date",
    "reply_id": "bigint",
    "status": "int",
    "writes": "bigint",
    "payload": "string",
}
_DDL = (
    ", ".join(f"{name} {data_type}" for name, data_type in _FILE_COLUMNS.items())
    + ", source string, stamp string"
)


def write_stamp(documents: DataFrame, folder: str, source: str, stamp: str) -> None:
    """Overwrite the partition for `source` and `stamp`, even if `documents` is empty."""
    with_metadata_df = documents.withColumns(
        {"source": lit(source), "stamp": lit(stamp), "writes": expr("1L")}
    )
    output_df = with_metadata_df.withColumn(
        "object_key", object_key("source", "stamp")
    ).select(*_FILE_COLUMNS)
    output_df.write.mode("overwrite").parquet(
        f"{folder}/raw/source={quote_plus(source)}/stamp={stamp}"
    )


def overwrite_archive_partitions(documents: DataFrame, folder: str) -> None:
    """Write documents partitioned by `source` and `stamp`, overwriting only the partitions present in the input."""
    output_df = documents.withColumns(
        {"object_key": object_key("source", "stamp"), "source": url_encode("source")}
    )
    (
        output_df.select(*_FILE_COLUMNS, "source", "stamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "stamp")
        .parquet(f"{folder}/raw")
    )


def read_archive(
    spark: SparkSession, folder: str, stamp: str | None = None
) -> DataFrame:
    """Read the archived documents. If `stamp` is given, only its partitions are listed and read."""
    base_path = f"{folder}/raw"
    paths = glob_paths(
        spark, f"{base_path}/source=*" + (f"/stamp={stamp}" if stamp else "")
    )
    if not paths:
        return create_empty_df(spark, _DDL)
    archive_df = spark.read.schema(_DDL).option("basePath", base_path).parquet(*paths)
    return archive_df.withColumn("source", expr("coalesce(url_decode(source), '')"))


def as_raw_files(archive_df: DataFrame) -> DataFrame:
    """Add `file_id`, `file_name` and `content` so that jobs that read raw files can also read the archive."""
    # Derive the file name from the partition columns so that filters on it allow partition pruning.
    file_name = expr("concat(source, '_', stamp, '.json')")
    return archive_df.withColumns(
        {"file_id": col("reply_id"), "file_name": file_name, "content": col("payload")}
    )
