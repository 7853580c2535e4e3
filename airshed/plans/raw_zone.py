"""Raw zone maintenance: file cataloguing, freshness checks, validation and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, exists, explode, expr, floor, lit, when

from airshed.functions.json_text import parse_json, deduplicate_json_keys
from airshed.functions.names import extract_source, extract_timestamp_text
from airshed.functions.times import (
    in_utc,
    parse_date,
    parse_offset_time,
    parse_stamp,
    parse_wall_clock,
    utc_date,
)
from airshed.operators.frames import create_empty_df, with_column_evaluated_once
from airshed.operators.latest import latest_per_key
from airshed.schemas import ENVELOPE_DDL
from airshed.sinks.commits import AppendTable
from airshed.sinks.files import write_output
from airshed.sinks.scope import Scope
from airshed.sources.documents import RAW_SOURCES, source_files, with_document
from airshed.sources.services import CURRENT_SOURCES, HISTORY_SOURCES
from airshed.workspace import glob_paths, materialize, run_concurrently

_BLOCKS_DDL = (
    "current struct<time string>, current_weather struct<time string>, data struct<time struct<iso string>>, "
    "hourly map<string, variant>, daily map<string, variant>"
)
_UNPACKED_DDL = "file_id bigint, station_id bigint, file_name string"
_BUNDLE_DDL = (
    f"{_UNPACKED_DDL}, modified_at timestamp, content string, source string, day date"
)
_PACKED_FILE_KEY = ["source", "day", "station_id", "file_name"]


def with_source_and_stamp(files: DataFrame) -> DataFrame:
    """Add the `source` and UTC `stamp` parsed from the file name; each is null if it cannot be parsed."""
    tagged_files = files.withColumn("source", extract_source("file_name", RAW_SOURCES))
    tagged_files = with_column_evaluated_once(
        tagged_files, "stamp", extract_timestamp_text("file_name", "source")
    )
    return tagged_files.withColumn("stamp", parse_stamp("stamp"))


def catalogue(files: DataFrame) -> DataFrame:
    """Return the latest file per station and source by name order, with counts of `writes` and distinct `names`."""
    write_counts = (
        source_files(files)
        .groupBy("station_id", "source", "file_name")
        .agg(expr("max(file_id) AS file_id"), expr("count(*) AS copies"))
    )
    aggregates = expr("sum(copies) AS writes"), expr("count(*) AS names")
    latest_files = latest_per_key(
        write_counts, ["station_id", "source"], ["file_name"], *aggregates
    )
    return with_source_and_stamp(latest_files).select(
        "station_id", "source", "writes", "names", "file_id", "file_name", "stamp"
    )


def read_document_metadata(files: DataFrame) -> DataFrame:
    """Return each service document's grid point, elevation and time zone, or nulls if it cannot be parsed."""
    service_files = source_files(files, [*CURRENT_SOURCES, *HISTORY_SOURCES])
    parsed = with_document(service_files, "envelope", "content", ENVELOPE_DDL)
    return parsed.selectExpr(
        "file_id",
        "station_id",
        "source",
        "file_name",
        "envelope IS NOT NULL AS readable",
        "envelope.*",
    )


def find_source_problems(
    stations: DataFrame,
    files: DataFrame,
    run_time: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find stations that lack a required source (`missing`) or have a current source older than `max_age` (`stale`)."""
    latest_timestamps = (
        with_source_and_stamp(files)
        .filter("stamp IS NOT NULL")
        .groupBy("station_id", "source")
        .agg(expr("max(stamp) AS latest_stamp"))
    )
    required_sources = stations.select(
        "station_id", explode(lit([*CURRENT_SOURCES, *HISTORY_SOURCES])).alias("source")
    )
    age_seconds = expr(
        f"{int(in_utc(run_time).timestamp())} - unix_seconds(latest_stamp)"
    )
    is_stale = col("source").isin(*CURRENT_SOURCES) & (
        age_seconds > max_age.total_seconds()
    )
    problem = when(age_seconds.isNull(), "missing").when(is_stale, "stale")
    return (
        required_sources.join(latest_timestamps, ["station_id", "source"], "left")
        .withColumns({"problem": problem, "age_minutes": floor(age_seconds / 60)})
        .filter("problem IS NOT NULL")
        .select("station_id", "source", "problem", "latest_stamp", "age_minutes")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's `source` and set its `verdict` to the first matching validation result.

    - `stray`: the file name matches no known source.
    - `bad_json`: the content is not a single JSON object.
    - `no_block`: the data block expected for the source is missing.
    - `ragged`: a history document's time array is missing or differs in length from a value array.
    - `bad_time`: a time value is not valid in the source's format.
    - `ok`: all checks passed.
    """
    has_length_mismatch = expr(
        "series IS NOT NULL AND (times IS NULL OR "
        "exists(map_values(series), found -> array_size(try_cast(found AS ARRAY<VARIANT>)) != size(times)))"
    )
    has_invalid_time = (
        when(
            expr("source = 'history_air'"),
            exists("times", lambda time: parse_wall_clock(time).isNull()),
        )
        .when(
            expr("source = 'history_weather'"),
            exists("times", lambda time: parse_date(time).isNull()),
        )
        .when(expr("source = 'feed'"), parse_offset_time("feed.time.iso").isNull())
        .otherwise(parse_wall_clock("point.time").isNull())
    )
    verdict = (
        when(expr("source IS NULL"), "stray")
        .when(expr("parsed IS NULL"), "bad_json")
        .when(expr("point IS NULL AND feed IS NULL AND series IS NULL"), "no_block")
        .when(has_length_mismatch, "ragged")
        .when(has_invalid_time, "bad_time")
        .otherwise("ok")
    )
    return with_column_evaluated_once(
        _with_source_block(files), "verdict", verdict
    ).select(*files.columns, "source", "verdict")


def _with_source_block(files: DataFrame) -> DataFrame:
    """Extract the data block for each file's `source` into `point`, `feed` or `series`, and add `times` for a series."""
    tagged_files = files.withColumn("source", extract_source("file_name", RAW_SOURCES))
    blocks = with_document(tagged_files, "parsed", "content", _BLOCKS_DDL).selectExpr(
        "*",
        "CASE source WHEN 'air' THEN parsed.current WHEN 'weather' THEN parsed.current_weather END AS point",
        "CASE source WHEN 'feed' THEN parsed.data END AS feed",
        "CASE source WHEN 'history_air' THEN parsed.hourly WHEN 'history_weather' THEN parsed.daily END AS series",
    )
    needs_reparse = (
        "startswith(source, 'history') AND parsed IS NOT NULL AND series IS NULL"
    )
    reparsed = parse_json(
        deduplicate_json_keys(expr(f"if({needs_reparse}, content, NULL)")), _BLOCKS_DDL
    )
    blocks = with_column_evaluated_once(blocks, "mended", reparsed).withColumn(
        "series",
        expr(
            "coalesce(series, if(source = 'history_air', mended.hourly, mended.daily))"
        ),
    )
    return with_column_evaluated_once(
        blocks,
        "times",
        expr("try_cast(try_element_at(series, 'time') AS ARRAY<STRING>)"),
    )


def validate_files(files: DataFrame, folder: str) -> DataFrame:
    """Return each file's validation result, and write files that are not `ok` to `quarantine` with their content."""
    classified_files = materialize(
        classify_files(files).withColumn(
            "content", expr("if(verdict = 'ok', NULL, content)")
        )
    )
    write_output(classified_files.filter("verdict != 'ok'"), folder, "quarantine")
    return classified_files.select("file_id", "station_id", "source", "verdict")


def pack_files(files: DataFrame, folder: str) -> DataFrame:
    """Compact files with valid names, unchanged, into `bundles/source=<source>/day=<day>` and return the manifest.

    If a file name was written more than once, the latest version is used. Files with invalid names are listed in the
    `unpacked` table. Only versions missing from a bundle are appended, so late-arriving files and interrupted runs
    cause no data loss. The input is not modified.
    """
    spark = files.sparkSession
    bundles_path = f"{folder}/bundles"
    tagged_files = (
        with_source_and_stamp(files).withColumn("day", utc_date("stamp")).drop("stamp")
    )
    dated_files = tagged_files.filter("day IS NOT NULL")
    bundled_files = _bundled_writes(spark, folder)
    files_to_pack = latest_per_key(
        dated_files.select(*bundled_files.columns), _PACKED_FILE_KEY, ["file_id"]
    )
    if not bundled_files.isEmpty():
        bundled_in_scope = Scope.of(dated_files, col("day")).prune(
            bundled_files, "trunc(day, 'month')", "day"
        )
        files_to_pack = files_to_pack.join(
            bundled_in_scope, [*_PACKED_FILE_KEY, "file_id"], "left_anti"
        )
    unpacked_table = AppendTable(spark, f"{folder}/unpacked", _UNPACKED_DDL)
    # Rebalance to write one file per small partition and split large partitions across files.
    writer = files_to_pack.hint("rebalance", "source", "day").write.partitionBy(
        "source", "day"
    )
    run_concurrently(
        spark,
        lambda: writer.parquet(bundles_path, "append"),
        lambda: unpacked_table.append(tagged_files.filter("day IS NULL")),
    )

    file_sizes = _bundled_writes(spark, folder).selectExpr(
        *_PACKED_FILE_KEY, "file_id", "octet_length(content) AS bytes"
    )
    manifest = (
        latest_per_key(file_sizes, _PACKED_FILE_KEY, ["file_id"])
        .groupBy("source", "day")
        .agg(
            expr("count(*) AS files"),
            expr("count(DISTINCT station_id) AS stations"),
            expr("coalesce(sum(bytes), 0) AS content_bytes"),
        )
    )
    return manifest.withColumn(
        "location",
        concat(lit(f"{bundles_path}/source="), "source", lit("/day="), "day"),
    )


def restore_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each file in the bundles written by `pack_files`."""
    return latest_per_key(_bundled_writes(spark, folder), _PACKED_FILE_KEY, ["file_id"])


def _bundled_writes(spark: SparkSession, folder: str) -> DataFrame:
    if not glob_paths(spark, f"{folder}/bundles/source=*"):
        return create_empty_df(spark, _BUNDLE_DDL)
    return spark.read.schema(_BUNDLE_DDL).parquet(f"{folder}/bundles")
