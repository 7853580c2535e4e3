"""Select the latest row or the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest full row per key according to `order_by`, plus any `extra_aggs` computed over the key.

    The ordering columns must be non-null, and rows that tie on them must be exact duplicates. Uses an aggregate
    instead of a window, so partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # One aggregate per column preserves hash aggregation and lets unused columns be pruned from the scan.
        latest_values = [
            expr(f"max_by({name}, {order_by[0]}) AS {name}") for name in value_cols
        ]
        return df.groupBy(*keys).agg(*latest_values, *extra_aggs)
    latest_struct = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _latest"
    )
    latest_df = df.groupBy(*keys).agg(latest_struct, *extra_aggs)
    return latest_df.select(
        *("_latest.*" if name == "_latest" else name for name in latest_df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in the `position` column.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")
