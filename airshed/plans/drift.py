"""Schema drift handling for clean files: schema inference and loading with schema evolution."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    map_filter,
    transform_values,
    try_element_at,
    when,
)

from airshed.functions.json_text import json_type
from airshed.functions.times import parse_record_time
from airshed.operators.frames import union_all
from airshed.plans.load import quarantine_records
from airshed.schemas import SNAPSHOT_TYPES
from airshed.sinks.warehouse import WarehouseTable, quote_identifier
from airshed.sources.clean_records import (
    ORIGIN_COLUMN,
    ORIGIN_TYPE,
    SHAPES,
    origin,
    classify_records,
    split_records,
    with_fields,
    clear_valid_record_text,
)
from airshed.workspace import materialize, run_concurrently

MAX_COLUMNS = 500
MORE_COLUMN = "__more__"
_OWN_COLUMNS = {ORIGIN_COLUMN: ORIGIN_TYPE, MORE_COLUMN: "map<string, string>"}

# The JSON value types that each column type can store losslessly, narrowest first. A string column can store any type.
_HOLDS = {
    "bigint": {"bigint"},
    "double": {"bigint", "double"},
    "boolean": {"boolean"},
    "timestamp": {"timestamp"},
}

_COUNTED_KINDS = ("bigint", "double", "boolean", "struct", "array")
_DETECTED_TYPE = """
    CASE filled WHEN 0 THEN 'string'
                WHEN bigints THEN 'bigint'
                WHEN bigints + doubles THEN 'double'
                WHEN booleans THEN 'boolean'
                WHEN structs THEN 'struct'
                WHEN arrays THEN 'array'
                ELSE 'string' END"""


def detect_schema(files: DataFrame) -> DataFrame:
    """Infer a type that fits all values of each top-level `field`, and report its record, null and file counts."""
    values = _explode_fields(with_fields(split_records(files)), "file_id").withColumn(
        "kind", json_type("value")
    )
    per_file = values.groupBy("field", "file_id").agg(
        expr("count(*) AS records"),
        expr("count(kind) AS filled"),
        *(
            expr(f"count_if(kind = '{value_type}') AS {value_type}s")
            for value_type in _COUNTED_KINDS
        ),
    )
    count_columns = per_file.drop("field", "file_id").columns
    fields = per_file.groupBy("field").agg(
        expr("count(*) AS files"),
        *(expr(f"sum({name}) AS {name}") for name in count_columns),
    )
    return fields.selectExpr(
        "field",
        f"{_DETECTED_TYPE} AS data_type",
        "records",
        "records - filled AS nulls",
        "files",
    )


def load_with_schema_evolution(
    files: DataFrame, tables: Mapping[str, WarehouseTable], output_dir: str
) -> None:
    """Append records to `tables["feed"]` if they have a `city`, else to `tables["snapshot"]`, evolving both schemas.

    Field names are lowercased. A new column gets the narrowest type that fits all its values. Existing files are never
    rewritten: a value that does not fit its column's type is stored as a string in `<name>__text`. The most frequent
    new fields are added first; once a table has `MAX_COLUMNS`, the rest overflow into the string map `MORE_COLUMN`.
    `ORIGIN_COLUMN` holds each row's station, file and position. Records that are not JSON objects go to `quarantine`.
    """
    records = materialize(clear_valid_record_text(classify_records(files)))
    load_tasks = (
        partial(
            _evolve_schema_and_append,
            records.filter(f"problem IS NULL AND shape = '{name}'"),
            tables[name],
        )
        for name in SHAPES
    )
    run_concurrently(
        files.sparkSession, *load_tasks, lambda: quarantine_records(records, output_dir)
    )


def describe_tables(
    spark: SparkSession, tables: Mapping[str, WarehouseTable]
) -> DataFrame:
    """Profile each stored field: whether schema evolution `added` it, its type, and its row and non-null counts."""
    profiles = union_all(
        describe(table.read(spark)).withColumn("table_name", lit(name))
        for name, table in tables.items()
        for describe in (_describe_columns, _describe_other_fields)
    )
    is_added = ~col("column_name").isin(*SNAPSHOT_TYPES)
    return profiles.select(
        "table_name",
        "column_name",
        is_added.alias("added"),
        "data_type",
        "row_count",
        "filled",
    )


def _describe_other_fields(stored: DataFrame) -> DataFrame:
    values = stored.select(explode(MORE_COLUMN).alias("column_name", "value"))
    non_null_counts = values.groupBy("column_name").agg(count("value").alias("filled"))
    return non_null_counts.withColumns(
        {"data_type": lit("string"), "row_count": stored.groupBy().count().scalar()}
    )


def _describe_columns(stored: DataFrame) -> DataFrame:
    types = dict(stored.drop(*_OWN_COLUMNS).dtypes)
    count_exprs = ", ".join(f"count({quote_identifier(name)})" for name in types)
    return (
        stored.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS filled")
        .withColumns(
            {"column_name": lit(list(types)), "data_type": lit(list(types.values()))}
        )
        .selectExpr("row_count", "inline(arrays_zip(column_name, data_type, filled))")
    )


def _explode_fields(records: DataFrame, keep: str) -> DataFrame:
    return records.selectExpr(keep, "explode(fields) AS (field, value)")


def _infer_value_kind(value: Column) -> Column:
    """Return the value's `json_type`, or `timestamp` for a string in the record timestamp format."""
    value_type = json_type(value)
    is_timestamp = (value_type == "string") & parse_record_time(
        value.try_cast("string")
    ).isNotNull()
    return when(is_timestamp, "timestamp").otherwise(value_type)


def _select_column_fields(
    records: DataFrame, columns: Collection[str]
) -> dict[str, set[str]]:
    """Return the value types of fields already in `columns` and of the most frequent new ones, up to `MAX_COLUMNS`."""
    values = _explode_fields(records, "shape").filter(~col("field").isin(*_OWN_COLUMNS))
    type_counts = values.groupBy(
        "field", _infer_value_kind(col("value")).alias("kind")
    ).count()
    fields = type_counts.groupBy("field").agg(
        collect_set("kind").alias("kinds"), F.sum("count").alias("records")
    )
    free_slots = max(MAX_COLUMNS - len(columns), 0)
    ranked = fields.orderBy(
        ~col("field").isin(*columns), desc("records"), "field"
    ).take(len(columns) + free_slots)
    existing_count = sum(row.field in columns for row in ranked)
    return {
        row.field: set(row.kinds)
        for row in sorted(ranked[: existing_count + free_slots])
    }


def _narrowest_type(value_types: set[str]) -> str:
    return next(
        (
            name
            for name, compatible in _HOLDS.items()
            if value_types and value_types <= compatible
        ),
        "string",
    )


def _typed_columns(
    name: str, value_types: set[str], data_type: str
) -> dict[str, Column]:
    """Cast a field to `data_type`, adding a string fallback column if any of its values are incompatible."""
    value = try_element_at("fields", lit(name))
    compatible = _HOLDS.get(data_type, set())
    if data_type == "string" or value_types <= compatible:
        return {name: value.try_cast(data_type)}
    fits_type = _infer_value_kind(value).isin(*compatible)
    return {
        name: when(fits_type, value.try_cast(data_type)),
        f"{name}__text": when(~fits_type, value.try_cast("string")),
    }


def _evolve_schema_and_append(records: DataFrame, table: WarehouseTable) -> None:
    spark = records.sparkSession
    existing_columns = (
        table.read(spark).columns
        if table.exists(spark)
        else [*_OWN_COLUMNS, *SNAPSHOT_TYPES]
    )
    field_types = _select_column_fields(records, existing_columns)
    base_schema = {
        name: _narrowest_type({dtype, *field_types.get(name, ())})
        for name, dtype in SNAPSHOT_TYPES.items()
    }
    table.create(spark, _OWN_COLUMNS | base_schema)
    table_schema = dict(table.read(spark).dtypes)
    overflow_fields = map_filter(
        "fields", lambda name, _: ~name.isin(list(field_types))
    )
    overflow_strings = transform_values(
        overflow_fields, lambda _, value: value.try_cast("string")
    )
    columns = {ORIGIN_COLUMN: origin(), MORE_COLUMN: overflow_strings}
    for name, value_types in field_types.items():
        columns |= _typed_columns(
            name, value_types, table_schema.get(name) or _narrowest_type(value_types)
        )
    rows = records.select(*(column.alias(name) for name, column in columns.items()))
    table.widen(spark, dict(rows.dtypes))
    table.append(rows)
