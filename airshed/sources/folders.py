"""Readers that load directories of JSON files with the schema of the `raw_files` and `clean_files` tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, substr, substring_index, when
from pyspark.sql.types import StructType

from airshed.operators.frames import get_shuffle_partitions, create_small_df
from airshed.sources.tables import NO_FILE_EXPIRY_OPTIONS
from airshed.workspace import glob_paths, materialize

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_LISTED_FILE = pa.schema(
    {"path": pa.string(), "modificationTime": pa.timestamp("us", "UTC")}
)
# Modification time in seconds, then 30 bits of the path hash: later writes get higher ids without coordination.
_FILE_ID = "shiftleft(unix_seconds(modificationTime), 30) + pmod(xxhash64(path), shiftleft(1, 30))"


def read_station_folders(
    spark: SparkSession,
    root: str,
    *,
    station_id: int | None = None,
    name_prefix: str = "",
    streaming: bool = False,
) -> DataFrame:
    """Recursively read `<root>/<station_id>/`, returning one row per file with its full content.

    If `station_id` is given, `root` itself is that station's directory. `name_prefix`, such as a provider name before
    the source, is stripped from file names that start with it. Files outside a station directory are skipped.

    In batch mode, executors list the station directories, a file is opened only if its content is used, and empty
    files are included. In streaming mode, a file is picked up only once it is non-empty.
    """
    matches = glob_paths(spark, root)
    if len(matches) != 1:
        raise FileNotFoundError(f"{root} does not name one folder.")
    if streaming:
        files = spark.readStream.load(
            root,
            "binaryFile",
            _BINARY_FILE,
            recursiveFileLookup=True,
            **NO_FILE_EXPIRY_OPTIONS,
        )
    else:
        files = _listed_files(spark, matches[0])
    top_level_dir = expr(
        f"substring_index(substring(path, {len(matches[0]) + 2}), '/', 1)"
    )
    station_col = top_level_dir if station_id is None else lit(station_id)
    name = substring_index("path", "/", -1)
    return files.select(
        expr(_FILE_ID).alias("file_id"),
        station_col.try_cast("bigint").alias("station_id"),
        substr(
            name, when(name.startswith(name_prefix), len(name_prefix) + 1).otherwise(1)
        ).alias("file_name"),
        expr("modificationTime AS modified_at"),
        expr("CAST(content AS STRING) AS content"),
    ).filter("station_id IS NOT NULL")


def _listed_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """Read the files under a directory like Spark's `binaryFile` source, but without skipping empty files."""
    file_system, root = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", root_uri), safe=":/@")
    )

    def exclude_hidden(entries: list[FileInfo]) -> list[FileInfo]:
        return [
            entry
            for entry in entries
            if not re.search(r"/[._]", entry.path[len(root) :])
        ]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for child in (
            entry
            for batch in batches
            for entry in file_system.get_file_info(batch["path"].to_pylist())
        ):
            is_dir = child.type == FileType.Directory
            entries = (
                file_system.get_file_info(FileSelector(child.path, recursive=True))
                if is_dir
                else [child]
            )
            files = [entry for entry in exclude_hidden(entries) if entry.is_file]
            paths = [root_uri + file.path[len(root) :] for file in files]
            yield pa.record_batch(
                [paths, [file.mtime for file in files]], schema=_LISTED_FILE
            )

    @arrow_udf("binary")
    def read_file(paths: pa.Array) -> pa.Array:
        def read_bytes(path: str) -> bytes:
            with file_system.open_input_stream(
                root + path[len(root_uri) :], compression=None
            ) as stream:
                return stream.read()

        return pa.array([read_bytes(path) for path in paths.to_pylist()], pa.binary())

    child_paths = [
        (entry.path,)
        for entry in exclude_hidden(file_system.get_file_info(FileSelector(root)))
    ]
    partitioned_paths = create_small_df(spark, child_paths, "path string").repartition(
        get_shuffle_partitions(spark)
    )
    listing = partitioned_paths.mapInArrow(
        list_files, "path string, modificationTime timestamp"
    )
    return materialize(
        listing.repartition(get_shuffle_partitions(spark), "path")
    ).withColumn("content", read_file("path"))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines, inferring the schema from all records unless one is given. Fails on a malformed line."""
    return spark.read.options(
        mode="FAILFAST", inferTimestamp=True, timeZone="UTC"
    ).json(path, schema)
