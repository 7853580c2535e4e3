"""Helpers for building DataFrames and tuning query plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.workspace import materialize

BROADCAST_BYTES = 32 << 20


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into every filter on it, which repeats expensive parsing. Wrapping the
    expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that joins with it are optimised away."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS STRUCT<{schema}>))) LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model parameters. Uses Arrow to avoid Python worker tasks."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to an aggregate with one row per key.

    Spark splits a skewed partition across tasks only if both sides come directly from a shuffle. An aggregate on
    the join keys does not, so the small side is shuffled again.
    """
    return rows.join(aggregates.hint("rebalance"), list(keys), how)


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize and measure one side of a join, and broadcast it only if it fits within `BROADCAST_BYTES`.

    Without this, Spark learns the size only after it has started shuffling the other side.
    """
    materialized_df = materialize(rows)
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer splits than there are cores; otherwise return it unchanged.

    Text compresses so well that a file that takes minutes to parse can be a single split.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for compute-heavy steps with small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
