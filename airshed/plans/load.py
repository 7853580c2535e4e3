"""Load clean files into a fixed-schema warehouse table. See `drift` for schema evolution."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    substr,
    to_json,
    when,
)

from airshed.functions.times import utc_date
from airshed.operators.frames import create_empty_df, union_all
from airshed.schemas import SNAPSHOT_TYPES
from airshed.sinks.commits import AppendTable
from airshed.sinks.warehouse import WarehouseTable, quote_identifier
from airshed.sources.clean_records import (
    ORIGIN_COLUMN,
    ORIGIN_TYPE,
    RECORD_DDL,
    SHAPES,
    origin,
    classify_records,
    parse_snapshot_records,
    clear_valid_record_text,
)
from airshed.sources.folders import read_json_lines
from airshed.workspace import materialize, run_concurrently


def append_snapshots(files: DataFrame, table: WarehouseTable, folder: str) -> None:
    """Append all records that match the snapshot schema, without deduplicating.

    Invalid records are appended to `quarantine` with their raw text and a `problem` code: `unreadable_file`,
    `not_an_object`, `unknown_field`, `bad_timestamp` or `wrong_type`.
    """
    unknown_field_count = array_size(
        array_except("field_names", lit(list(SNAPSHOT_TYPES)))
    )
    validation_error = (
        when(unknown_field_count > 0, "unknown_field")
        .when(expr("timestamp IS NULL"), "bad_timestamp")
        .when(col("mistyped"), "wrong_type")
    )
    classified_df = parse_snapshot_records(files).withColumn(
        "problem", coalesce("problem", validation_error)
    )
    records = materialize(clear_valid_record_text(classified_df.drop("field_names")))
    valid_df = records.filter("problem IS NULL").select(
        "file_id", "record_no", "station_id", *SNAPSHOT_TYPES
    )
    run_concurrently(
        files.sparkSession,
        lambda: table.append_by_month(valid_df, utc_date("timestamp")),
        lambda: quarantine_records(records, folder),
    )


def append_json_lines(spark: SparkSession, path: str, table: WarehouseTable) -> None:
    """Append a JSON Lines dataset, such as a job's clean output, to `table`. A malformed line fails the whole load.

    The schema is inferred from the data for a new table. Later loads use the table's schema, so a measure keeps its
    type even if one dataset contains only nulls or integers for it.
    """
    schema = table.read(spark).schema if table.exists(spark) else None
    table.append(read_json_lines(spark, path, schema))


def stage_as_json_lines(files: DataFrame, folder: str) -> DataFrame:
    """Stage records under `json_lines/<shape>` for loaders that only accept JSON Lines, and read them back.

    Each line starts with the origin field, which replaces any existing field of that name. Each shape's schema is
    inferred on read, as such a loader would do. Column names must be unique ignoring case, so field names are
    lowercased and nested objects are serialized as strings. The two shapes use different measurement scales, so
    output columns are named `<shape>_<field>`. Records that are not JSON objects go to `quarantine`.
    """
    spark = files.sparkSession
    payload_json = expr(
        rf"""CASE WHEN json_object_keys(record) = array_remove(map_keys(fields), '{ORIGIN_COLUMN}')
                       AND regexp_count(record, '[{{]') = 1
                  THEN trim(translate(record, '\t\r\n', ''))
                  ELSE to_json(transform_values(
                      map_filter(fields, (name, value) -> name != '{ORIGIN_COLUMN}'),
                      (name, value) -> if(schema_of_variant(value) LIKE '%OBJECT%', to_json(value)::variant, value)))
             END"""
    )
    suffix = when(
        payload_json.contains('"'), concat(lit(","), substr(payload_json, lit(2)))
    ).otherwise("}")
    line = concat(lit(f'{{"{ORIGIN_COLUMN}":'), to_json(origin()), suffix)
    lines = classify_records(files).withColumn(
        "record", when(isnull("problem"), line).otherwise(col("record"))
    )
    records = materialize(lines.drop("fields"))

    def stage_shape(shape: str) -> DataFrame:
        path = f"{folder}/json_lines/{shape}"
        records.filter(f"problem IS NULL AND shape = '{shape}'").select(
            "record"
        ).write.text(path)
        df = read_json_lines(spark, path)
        if not df.columns:
            df = create_empty_df(spark, f"{ORIGIN_COLUMN} {ORIGIN_TYPE}")
        data_cols = (
            col(quote_identifier(name)).alias(f"{shape}_{name}")
            for name in df.drop(ORIGIN_COLUMN).columns
        )
        key_cols = (
            f"{ORIGIN_COLUMN}.{name}" for name in ("station_id", "file_id", "record_no")
        )
        return df.select(*key_cols, lit(shape).alias("shape"), *data_cols)

    staging_tasks = (partial(stage_shape, shape) for shape in SHAPES)
    return union_all(
        run_concurrently(
            spark, lambda: quarantine_records(records, folder), *staging_tasks
        )[1:]
    )


def quarantine_records(records: DataFrame, folder: str) -> None:
    """Append records with a non-null `problem` to the `quarantine` table."""
    quarantine_table = AppendTable(
        records.sparkSession, f"{folder}/quarantine", RECORD_DDL
    )
    quarantine_table.append(records.filter("problem IS NOT NULL"))
