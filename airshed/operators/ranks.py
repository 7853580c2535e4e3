"""Exact ranks and quantiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airshed.workspace import materialize

_BUCKETS_PER_UNIT = 1024


def cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add running totals to `counts`, which has one row with a `count` per non-null key and finite `value`.

    `up_to` counts the key's values less than or equal to `value`, and `total` counts all of them. Values are grouped
    into buckets about a thousandth of their magnitude wide. Only a key's bucket totals are shuffled to a single task;
    each bucket is then sorted independently.
    """
    bucketed = materialize(counts).selectExpr(
        "*", f"floor(asinh(value) * {_BUCKETS_PER_UNIT}) AS _band"
    )
    running_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(running_window) - col("_size")).alias("_below"),
            F.sum("_size").over(full_window).alias("total"),
        )
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy("value")
    )
    joined = bucketed.join(offsets, [*keys, "_band"])
    return joined.withColumn("up_to", col("_below") + bucket_running_count).drop(
        "_band", "_below"
    )


def exact_percentile(percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile over the output of `cumulative_counts`."""
    return expr(f"min(value) FILTER (WHERE up_to * 100 >= total * {percent})")


def mean_rank() -> Column:
    """Return each value's 1-based rank over the output of `cumulative_counts`. Ties get their average rank."""
    return expr("up_to - (count - 1) / 2")
