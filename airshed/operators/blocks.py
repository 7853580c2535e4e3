"""Split long series into blocks, so that an ordered window never processes an entire hot key in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from airshed.functions.times import DAY
from airshed.operators.frames import get_shuffle_partitions
from airshed.workspace import materialize

BLOCK_SECONDS = 7 * DAY
_SPLITS_PER_PARTITION = 8


def assign_time_blocks(
    df: DataFrame,
    time: str,
    *,
    look_back: int = 0,
    look_ahead: int = 0,
    width: int = BLOCK_SECONDS,
) -> DataFrame:
    """Assign rows to blocks of `width` seconds, replicating rows near a boundary into the neighbouring blocks.

    Adds `second` (the time in epoch seconds), `block`, and `at_home`, which is false for replicated rows. In a
    window partitioned by the series key and `block`, each original row can access all rows from `look_back`
    seconds before it to `look_ahead` seconds after it.
    """
    block_ids = f"sequence(floor((second - {look_ahead}) / {width}), floor((second + {look_back}) / {width}))"
    return (
        df.selectExpr("*", f"unix_seconds({time}) AS second")
        .selectExpr("*", f"explode({block_ids}) AS block")
        .selectExpr("*", f"block = floor(second / {width}) AS at_home")
    )


def block_start_date(time: str) -> Column:
    """Return the UTC start date of the block containing `time`, assuming the default block width."""
    block_id = f"floor(unix_seconds({time}) / {BLOCK_SECONDS})"
    return expr(f"date_from_unix_date(int({block_id} * {BLOCK_SECONDS // DAY}))")


def assign_run_ids(
    fragments: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    opens: Column,
    closes: Column,
) -> DataFrame:
    """Add `run`, an ID shared by all fragments of a run that was split at block boundaries.

    `opens` and `closes` indicate whether a fragment contains the true start and end of its run. Complete runs get
    their own window partition, so a series' shared partition holds at most two fragments per block.
    """
    complete_run_key = when(opens & closes, col(order_by))
    preceding_window = (
        Window.partitionBy(*keys, complete_run_key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_number = count_if(closes).over(preceding_window)
    return fragments.withColumn(
        "run", struct(complete_run_key.alias("alone"), run_number.alias("number"))
    )


def split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], piece_rows: int
) -> DataFrame:
    """Add `piece`, which range-partitions each group of more than `piece_rows` rows into splits of about that size.

    `piece` increases with `order_by` and is null for groups that are not split. Splits are made larger if they would
    far outnumber the shuffle partitions. Use this when time blocks do not bound the group size. The keys must be
    non-null.
    """
    large_groups = df.groupBy(*keys).count().filter(f"count > {piece_rows}")
    num_rows_to_split = large_groups.agg(F.sum("count")).first()[0]
    null_piece = lit(None).cast("int")
    if not num_rows_to_split:
        return df.withColumn("piece", null_piece)
    large_groups = materialize(large_groups.select(*keys))
    num_splits = min(
        math.ceil(num_rows_to_split / piece_rows),
        _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    partitioned_df = df.join(large_groups, list(keys), "left_semi").repartitionByRange(
        num_splits, *keys, *order_by
    )
    # Range boundaries are sampled, so checkpoint to keep the splits identical for all downstream uses.
    split_df = materialize(partitioned_df.withColumn("piece", spark_partition_id()))
    return (
        df.join(large_groups, list(keys), "left_anti")
        .withColumn("piece", null_piece)
        .unionByName(split_df)
    )
