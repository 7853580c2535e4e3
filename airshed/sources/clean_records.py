"""Parse clean files (JSON Lines or a single JSON array) into records and fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, json_object_keys, struct, when

from airshed.functions.json_text import (
    CORRUPT_RECORD_FIELD,
    is_json_object,
    json_array_elements,
    parse_json,
    deduplicate_json_keys,
)
from airshed.functions.times import parse_record_time
from airshed.functions.values import null_non_finite
from airshed.operators.frames import with_column_evaluated_once
from airshed.schemas import SNAPSHOT_MEASURES, SNAPSHOT_MEASURES_DDL

RECORD_COLUMNS = (
    "file_id",
    "station_id",
    "file_name",
    "record_no",
    "record",
    "problem",
)
RECORD_DDL = "file_id bigint, station_id bigint, file_name string, record_no int, record string, problem string"
SHAPES = ("snapshot", "feed")
ORIGIN_COLUMN = "__origin__"
ORIGIN_TYPE = "struct<station_id: bigint, file_id: bigint, record_no: int>"

# Map keys must be unique, so in the rare record with duplicate keys, keep only the last occurrence of each.
_DEDUPLICATED_FIELDS_SQL = """
    CASE WHEN size(array_distinct(_names)) = size(_names) THEN map_from_arrays(_names, map_values(_parsed))
         ELSE map_from_entries(filter(
             arrays_zip(_names, map_values(_parsed)),
             (entry, i) -> NOT array_contains(slice(_names, i + 2, size(_names)), entry._names))) END"""


def split_records(files_df: DataFrame) -> DataFrame:
    """Split files into one row per record, as JSON text, numbered from 0 within each file.

    Malformed records have `problem` set to `not_an_object`. An unparseable array produces a single row with the
    file's content and `problem` set to `unreadable_file`. Empty files produce no rows.
    """
    lines = expr(r"filter(split(content, '\n'), line -> line RLIKE r'\S')")
    records = when(
        expr(r"content RLIKE r'\A\s*\['"), json_array_elements("content")
    ).otherwise(lines)
    split_df = with_column_evaluated_once(
        files_df.filter("content IS NOT NULL"), "records", records
    )
    exploded_df = split_df.selectExpr(
        "file_id",
        "station_id",
        "file_name",
        "records IS NOT NULL AS readable",
        "posexplode(coalesce(records, array(content))) AS (pos, record)",
    )
    problem = when(~col("readable"), "unreadable_file").when(
        ~is_json_object("record"), "not_an_object"
    )
    validated_df = with_column_evaluated_once(exploded_df, "problem", problem)
    return validated_df.withColumn("record_no", expr("if(readable, pos, NULL)")).select(
        *RECORD_COLUMNS
    )


def parse_snapshot_records(files_df: DataFrame) -> DataFrame:
    """Split files with `split_records` and add the typed snapshot columns, `field_names` and a `mistyped` flag.

    Missing and mistyped values become null, as does a `timestamp` that is not a valid UTC time with milliseconds.
    """
    schema = f"timestamp string, {SNAPSHOT_MEASURES_DDL}, {CORRUPT_RECORD_FIELD} string"
    records_df = with_column_evaluated_once(
        split_records(files_df), "typed", parse_json("record", schema)
    )
    records_df = with_column_evaluated_once(
        records_df, "field_names", json_object_keys("record")
    )
    return null_non_finite(
        records_df.select(
            *RECORD_COLUMNS,
            "field_names",
            expr(f"typed.{CORRUPT_RECORD_FIELD} IS NOT NULL AS mistyped"),
            parse_record_time("typed.timestamp").alias("timestamp"),
            *(f"typed.{name}" for name in SNAPSHOT_MEASURES),
        )
    )


def with_fields(records_df: DataFrame, *, fold_case: bool = False) -> DataFrame:
    """Add `fields`, mapping each valid record's top-level keys to variants. Duplicate keys keep their last value."""
    parsed_col = when(
        expr("problem IS NULL"), parse_json("record", "map<string, variant>")
    )
    keys_sql = (
        "transform(map_keys(_parsed), name -> lower(name))"
        if fold_case
        else "map_keys(_parsed)"
    )
    deduplicated_json = deduplicate_json_keys(
        expr("if(problem IS NULL AND _parsed IS NULL, record, NULL)")
    )
    records_df = with_column_evaluated_once(records_df, "_parsed", parsed_col)
    records_df = with_column_evaluated_once(
        records_df,
        "_parsed",
        coalesce("_parsed", parse_json(deduplicated_json, "map<string, variant>")),
    )
    records_df = with_column_evaluated_once(records_df, "_names", expr(keys_sql))
    return with_column_evaluated_once(
        records_df, "fields", expr(_DEDUPLICATED_FIELDS_SQL)
    ).drop("_parsed", "_names")


def classify_records(files_df: DataFrame) -> DataFrame:
    """Return records with `fields` (keys lowercased) and `shape`. A `city` key marks a feed record, in AQI values."""
    shape = expr("if(map_contains_key(fields, 'city'), 'feed', 'snapshot')")
    return with_fields(split_records(files_df), fold_case=True).withColumn(
        "shape", shape
    )


def origin() -> Column:
    """Build the record lineage struct stored in `ORIGIN_COLUMN`."""
    return struct("station_id", "file_id", "record_no")


def clear_valid_record_text(records_df: DataFrame) -> DataFrame:
    """Set `record` to null for valid records. Invalid records keep their raw text for quarantine."""
    return records_df.withColumn("record", expr("if(problem IS NULL, NULL, record)"))
