"""As-of joins: match each left row to the right row that is closest in time.

The right side is aggregated to one row per key and timestamp, and each row is assigned the interval up to the
next timestamp. A left row falls into at most one interval, so an equi-join on the key and a time slot finds its
match. The left side is never grouped or sorted by time, the join does not fan out, and oversized slots are
split by AQE skew join handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lead

from airshed.functions.times import HOUR
from airshed.operators.blocks import assign_time_blocks

_MICROS_PER_SECOND = 1_000_000
_SLOTS_PER_BLOCK = 14


def bracket_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    tie_break: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the structs `before` and `after`: the closest right rows at or before and at or after each left row.

    Each holds the right side's non-key columns and is null if no row lies within `tolerance`, inclusive. When
    right rows share a timestamp, `before` takes the highest `tie_break` and `after` the lowest. Every left row
    appears exactly once; rows with a null timestamp never match.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    slot_us = max(HOUR, 2 * math.ceil(tolerance.total_seconds())) * _MICROS_PER_SECOND
    intervals = _build_slot_intervals(
        _aggregate_per_timestamp(right, keys, time, tie_break),
        keys,
        time,
        tolerance_us,
        slot_us,
    )
    time_us = f"unix_micros({time})"
    join_conditions = [
        *(f"{key} = _right_{key}" for key in (*keys, "_slot")),
        f"{time_us} BETWEEN _from AND _to",
    ]
    left_with_slot = left.selectExpr(
        "*", f"{_slot_index_sql(time_us, slot_us)} AS _slot"
    )
    joined_df = left_with_slot.join(
        intervals.hint("merge"), expr(" AND ".join(join_conditions)), "left"
    )
    before = f"CASE WHEN {time_us} - _at BETWEEN 0 AND {tolerance_us} THEN _last END"
    after = f"CASE WHEN {time_us} <= _at THEN _first WHEN unix_micros(_next.{time}) - {time_us} <= {tolerance_us} THEN _next END"
    return joined_df.selectExpr(
        *left.columns, f"{before} AS before", f"{after} AS after"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    tie_break: str,
    tolerance: timedelta,
    direction: Literal["nearest", "backward", "forward"] = "nearest",
) -> DataFrame:
    """Add the columns of the closest right row within `tolerance`, or nulls. Only the left timestamp is kept.

    If two timestamps are equally close, the earlier is used. All added values, including nulls, come from one row.
    See `bracket_join` for how duplicate timestamps are resolved.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time)]
    if conflicting_cols := sorted(set(value_cols) & set(left.columns)):
        raise ValueError(
            f"Both sides of the as-of join have the columns {conflicting_cols}."
        )
    before_is_nearer = f"2 * unix_micros({time}) <= unix_micros(before.{time}) + unix_micros(after.{time})"
    match_exprs = {
        "backward": "before",
        "forward": "after",
        "nearest": f"if(after IS NULL OR {before_is_nearer}, before, after)",
    }
    bracketed_df = bracket_join(
        left, right, keys=keys, time=time, tie_break=tie_break, tolerance=tolerance
    )
    matched_df = bracketed_df.selectExpr(
        *left.columns, f"{match_exprs[direction]} AS _match"
    )
    return matched_df.selectExpr(
        *left.columns, *(f"_match.{name}" for name in value_cols)
    )


def _slot_index_sql(time_us: str, slot_us: int) -> str:
    """Return SQL for the slot index. Uses integer floor division because doubles can lose microsecond precision."""
    return f"({time_us} - pmod({time_us}, {slot_us})) DIV {slot_us}"


def _aggregate_per_timestamp(
    right: DataFrame, keys: Sequence[str], time: str, tie_break: str
) -> DataFrame:
    """Return the `_first` and `_last` row by `tie_break` for each key and timestamp (`_at`, in microseconds)."""
    value_cols = [name for name in right.columns if name not in (*keys, time)]

    def build_row_struct(agg_func: str) -> str:
        fields = ", ".join(
            f"{agg_func}({name}, {tie_break}) AS {name}" for name in value_cols
        )
        return f"struct({time}, {fields})"

    return (
        right.filter(f"{time} IS NOT NULL")
        .groupBy(*keys, time)
        .agg(
            expr(f"{build_row_struct('min_by')} AS _first"),
            expr(f"{build_row_struct('max_by')} AS _last"),
        )
        .selectExpr("*", f"unix_micros({time}) AS _at")
    )


def _build_slot_intervals(
    df: DataFrame, keys: Sequence[str], time: str, tolerance_us: int, slot_us: int
) -> DataFrame:
    """Add each row's `_from`..`_to` interval and `_next` row, then explode to one row per overlapping slot."""
    overlap_seconds = math.ceil(tolerance_us / _MICROS_PER_SECOND)
    with_blocks = assign_time_blocks(
        df,
        time,
        look_back=overlap_seconds,
        look_ahead=overlap_seconds,
        width=_SLOTS_PER_BLOCK * slot_us // _MICROS_PER_SECOND,
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("_at")
    with_neighbours = with_blocks.withColumns(
        {
            "_previous_at": lag("_at").over(block_window),
            "_next": lead("_first").over(block_window),
        }
    )
    # Within the tolerance, an interval extends up to the next timestamp and back over times the previous one cannot cover.
    intervals = with_neighbours.selectExpr(
        "*",
        f"least(_at, greatest(_at - {tolerance_us}, _previous_at + {tolerance_us} + 1)) AS _from",
        f"least(_at + {tolerance_us}, unix_micros(_next.{time}) - 1) AS _to",
    )
    slots = intervals.selectExpr(
        "*",
        f"explode(sequence({_slot_index_sql('_from', slot_us)}, {_slot_index_sql('_to', slot_us)})) AS _slot",
    )
    # Rows near a boundary appear in two blocks, so keep only each block's own slots to avoid duplicates.
    return slots.filter(f"floor(_slot / {_SLOTS_PER_BLOCK}) = block").selectExpr(
        *(f"{key} AS _right_{key}" for key in (*keys, "_slot")),
        "_from",
        "_to",
        "_at",
        "_first",
        "_last",
        "_next",
    )
