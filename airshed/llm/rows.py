"""Helpers for DataFrames that may have null or duplicate IDs and arbitrarily named extra columns."""

from __future__ import annotations

import gc
from threading import Timer

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

_COPIES_PER_ROW = 10_000
_RELEASE_DELAY_SECONDS = 2


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, appending underscores as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def document_key(*extra_cols: str) -> Column:
    """Build a compact, null-safe join key from `doc_id` and a hash of `text` and `extra_cols`."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text", *extra_cols).alias("content"),
    )


def deduplicate_by_key(documents: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per `document_key`, ordered by the non-text columns.

    Tasks also deduplicate map-side, before the shuffle.
    """
    sort_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    rank_col = unique_column_name(documents, "position")
    window = Window.partitionBy(key_col).orderBy(struct(*sort_columns).cast("string"))
    return (
        documents.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in `count_col`, replacing that column with a 1-based copy number.

    Rows with large counts are expanded across multiple tasks to avoid skew.
    """
    total = col(count_col)
    start_col = unique_column_name(df, "first")
    unskewed = df.filter(total.between(1, _COPIES_PER_ROW)).withColumn(
        start_col, lit(1)
    )
    skewed = df.filter(total > _COPIES_PER_ROW)
    skewed = skewed.withColumn(
        start_col, explode(sequence(lit(1), total, lit(_COPIES_PER_ROW)))
    ).repartition(start_col)
    copy_numbers = sequence(
        start_col, least(total, col(start_col) + (_COPIES_PER_ROW - 1))
    )
    return (
        unskewed.union(skewed)
        .withColumn(count_col, explode(copy_numbers))
        .drop(start_col)
    )


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete materialized steps' shuffle files before later steps write more.

    Spark deletes the files once their plans are garbage-collected, which it otherwise forces only every 30 minutes.
    Python reports released objects to the JVM once a second, so the JVM collection runs after a short delay.
    """
    gc.collect()
    gc_timer = Timer(_RELEASE_DELAY_SECONDS, spark.sparkContext._jvm.System.gc)
    gc_timer.daemon = True
    gc_timer.start()
