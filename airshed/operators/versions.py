"""Build SCD Type 2 version history with validity intervals from repeated loads of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    expr,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from airshed.operators.blocks import split_large_groups


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    value_columns: Sequence[str],
    split_rows: int,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_columns`, ordered by `time_column`, into versions.

    Each version has the columns of its first row, a 1-based `version`, `row_count`, `valid_from` and `valid_to`
    (null for the latest version). A key with more than `split_rows` rows is sorted in separate splits, which exchange
    only one summary row each.
    """
    splits = split_large_groups(df, keys, [time_column, tiebreaker], split_rows)
    versions = _build_split_versions(
        splits, keys, time_column, tiebreaker, value_columns
    )
    columns = [*df.columns, "version", "row_count", "valid_from", "valid_to"]
    merged = _merge_split_versions(versions.filter("piece IS NOT NULL"), keys)
    return (
        versions.filter("piece IS NULL")
        .select(*columns)
        .unionByName(merged.select(*columns))
    )


def _build_split_versions(
    splits: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Build versions independently within each split, storing the tracked values in the `_state` struct."""
    split_window = Window.partitionBy(*keys, "piece").orderBy(time_column, tiebreaker)
    full_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(*value_columns)
    numbered = splits.withColumns(
        {
            "_state": state,
            "_previous": lag(state).over(split_window),
            "_row": row_number().over(split_window),
            "_rows": count("*").over(full_window),
        }
    )
    return numbered.filter("NOT _state <=> _previous").withColumns(
        {
            "version": row_number().over(split_window),
            "row_count": coalesce(lead("_row").over(split_window), expr("_rows + 1"))
            - col("_row"),
            "valid_from": col(time_column),
            "valid_to": lead(time_column).over(split_window),
        }
    )


def _merge_split_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Renumber versions across splits and merge those that span a split boundary."""
    return (
        versions.join(_compute_split_boundaries(versions, keys), [*keys, "piece"])
        .filter("version > 1 OR NOT _runs_on")
        .withColumns(
            {
                "version": expr("int(version + _offset)"),
                "row_count": expr(
                    "row_count + if(version = _versions, _rows_beyond, 0)"
                ),
                "valid_to": expr("if(version = _versions, _changes_at, valid_to)"),
            }
        )
    )


def _compute_split_boundaries(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the metadata needed to merge each split with the others, including its version count `_versions`.

    `_runs_on`: whether its first version continues the previous split. `_offset`: the offset for its version numbers.
    `_changes_at` and `_rows_beyond`: the actual end time of its last version, and the rows later splits add to it.
    """
    summaries = versions.groupBy(*keys, "piece").agg(
        expr(
            "min_by(struct(_state, row_count, valid_from, valid_to), version) AS head"
        ),
        expr("max_by(_state, version) AS last_state"),
        expr("max(version) AS _versions"),
    )
    running_window = Window.partitionBy(*keys).orderBy("piece")
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("piece"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_rows = expr("if(_runs_on, head.row_count, 0)")
    new_versions = expr("_versions - int(_runs_on)")
    first_change = expr(
        "struct(if(_runs_on, head.valid_to, head.valid_from) AS at, carried_so_far)"
    )
    return (
        summaries.withColumn(
            "_runs_on",
            equal_null("head._state", lag("last_state").over(running_window)),
        )
        .withColumns(
            {
                "_offset": F.sum(new_versions).over(running_window) - col("_versions"),
                "carried_so_far": F.sum(carryover_rows).over(running_window),
                "carried_in_all": F.sum(carryover_rows).over(Window.partitionBy(*keys)),
            }
        )
        .withColumn(
            "change",
            last(when(new_versions > 0, first_change), ignorenulls=True).over(
                following_window
            ),
        )
        .selectExpr(
            *keys,
            "piece",
            "_runs_on",
            "_versions",
            "_offset",
            "change.at AS _changes_at",
            "coalesce(change.carried_so_far, carried_in_all) - carried_so_far AS _rows_beyond",
        )
    )
