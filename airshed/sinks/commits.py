"""Atomic, idempotent appends and upserts on plain Parquet folders.

Spark has no built-in `MERGE` for Parquet, and overwriting partitions in place loses data if the job fails midway.
Each change is therefore a regular Spark write to a new `commit=<number>/attempt=<id>` folder, committed once Spark
writes its `_SUCCESS` marker. Partial writes are never visible, replaying a commit is a no-op, and files are immutable.
Streaming queries use the batch ID as the commit number for exactly-once output. Each table must have a single writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from airshed.operators.frames import create_empty_df, join_null_safe, union_all
from airshed.operators.latest import latest_per_key
from airshed.sinks.files import SUCCESS_MARKER_OPTIONS, repartition_for_write
from airshed.sinks.scope import FULL_SCOPE, Scope
from airshed.workspace import cached, ensure_folder, glob_paths

# Partition and sort columns for tables with a `day` expression.
FILE_ORDER = ("month", "_day")

_COMMIT_PATH = re.compile(r"(.*/commit=(\d+)/attempt=(full|months|part)-\w+)/_SUCCESS")
_METADATA_DDL = (
    "_withdrawn boolean, _day date, commit bigint, attempt string, month date"
)


class _Commit(NamedTuple):
    """A folder holding incremental changes, or a full snapshot of the table or one `month` as of commit `number`."""

    number: int
    is_full: bool
    path: str
    month: str | None = None


class AppendTable:
    """An append-only table.

    `day` is an optional expression for each row's date. If set, files are partitioned by month and sorted by day, so
    reading a `Scope` skips most of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._day = day
        self._nothing = create_empty_df(spark, schema)
        self._listing: list[_Commit] | None = None
        self._months: dict[str, list[str]] = {}
        self.columns = self._nothing.columns

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the commit listing within this context. Only safe for the table's writer, which sees every change."""
        self._listing = self._finished()
        try:
            yield
        finally:
            self._listing = None

    def commit_numbers(self) -> list[int]:
        """Return the numbers of all completed commits in ascending order."""
        return sorted({commit.number for commit in self._finished()})

    def has_commit(self, number: int) -> bool:
        """Return whether commit `number` has completed."""
        return number in self.commit_numbers()

    def is_first(self, number: int) -> bool:
        """Return True if no commit precedes `number`."""
        return not self._visible(before=number)

    def next_number(self) -> int:
        """Return the next commit number for a batch job."""
        return max(self.commit_numbers(), default=-1) + 1

    def commit(self, number: int, df: DataFrame) -> None:
        """Write `df` as commit `number`, unless that commit has already completed."""
        if not self.has_commit(number):
            self._write(number, "part", self._as_stored(df))

    def append(self, df: DataFrame) -> None:
        """Write a batch job's side output, such as its rejected rows, as the next commit."""
        self.commit(self.next_number(), repartition_for_write(df))

    def read(self, before: int | None = None, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the rows in `scope` from the latest table state, or from the state preceding commit `before`."""
        return self._current(self._visible(before), scope)

    def changed_by(self, number: int) -> DataFrame:
        """Return the rows written or deleted by commit `number`."""
        commits = [
            commit
            for commit in self._visible(before=number + 1)
            if commit.number == number
        ]
        return self._scan(commits, FULL_SCOPE).select(*self.columns)

    def scope_of(self, df: DataFrame) -> Scope:
        """Return the station-days covered by `df`, or the full scope if the table has no `day` expression."""
        return FULL_SCOPE if self._day is None else Scope.of(df, self._day)

    def touched_by(self, number: int) -> Scope:
        """Return the station-days affected by commit `number`, or the full scope for the first commit."""
        return (
            FULL_SCOPE
            if self.is_first(number)
            else self.scope_of(self.changed_by(number))
        )

    def compact(self) -> None:
        """Compact all commits except the latest into one, so that readers open fewer files.

        Tables with a `day` expression rewrite only the month partitions changed since the last compaction. The latest
        commit is excluded because a stream may still replay that micro-batch, which reads the preceding state.
        """
        prior_commits = self._visible(before=max(self.commit_numbers(), default=0))
        uncompacted_commits = [
            commit for commit in prior_commits if commit.month is None
        ]
        if len(prior_commits) <= 1 or not uncompacted_commits:
            return
        months = {
            month
            for commit in uncompacted_commits
            for month in self._months_in(commit.path)
        }
        df = self._current(
            [commit for commit in prior_commits if commit.month in {None, *months}],
            FULL_SCOPE,
        )
        if months or self._day is None:
            self._write(
                prior_commits[-1].number,
                "months" if months else "full",
                self._as_stored(df),
                sorted(months),
            )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction, for a retention job to delete."""
        active_commits = set(self._visible())
        return [
            commit.path for commit in self._finished() if commit not in active_commits
        ]

    def _finished(self) -> list[_Commit]:
        if self._listing is not None:
            return sorted(self._listing)
        markers = glob_paths(self.spark, f"{self.path}/commit=*/attempt=*/_SUCCESS")
        attempts = (_COMMIT_PATH.fullmatch(marker).groups() for marker in markers)
        return sorted(
            commit
            for path, number, kind in attempts
            for commit in self._commits_in(path, int(number), kind)
        )

    def _commits_in(self, path: str, number: int, kind: str) -> list[_Commit]:
        if kind == "months":
            return [
                _Commit(number, True, f"{path}/{month}", month)
                for month in self._months_in(path)
            ]
        return [_Commit(number, kind == "full", path)]

    def _months_in(self, path: str) -> list[str]:
        """List the month partition names of a completed write. They never change, so the result is cached."""
        if path not in self._months:
            self._months[path] = [
                folder.rpartition("/")[2]
                for folder in glob_paths(self.spark, f"{path}/month=*")
            ]
        return self._months[path]

    def _visible(self, before: int | None = None) -> list[_Commit]:
        """Return one attempt per completed commit, starting from the latest snapshot of the table or of each month."""
        visible: list[_Commit] = []
        for commit in self._finished():
            if before is not None and commit.number >= before:
                break
            if commit.month:
                visible = [
                    prior
                    for prior in visible
                    if prior.month not in (None, commit.month)
                ] + [commit]
            elif commit.is_full:
                visible = [commit]
            elif not visible or visible[-1].number < commit.number:
                visible.append(commit)
        return visible

    def _as_stored(
        self, df: DataFrame, withdrawn: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self._nothing.dtypes
        )
        return df.selectExpr(*cast_exprs, f"{withdrawn} AS _withdrawn", *keep)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_day", self._day).selectExpr(
            "*", "trunc(_day, 'month') AS month"
        )

    def _write(
        self, number: int, kind: str, df: DataFrame, months: Sequence[str] = ()
    ) -> None:
        if self._day is None:
            writer = df.write
        else:
            partitioned_df = (
                df
                if "_day" in df.columns
                else repartition_for_write(self._dated(df), "_day")
            )
            writer = partitioned_df.sortWithinPartitions(*FILE_ORDER).write.partitionBy(
                "month"
            )
        path = f"{self.path}/commit={number}/attempt={kind}-{uuid.uuid4().hex}"
        # A month whose rows were all deleted still needs a partition folder to supersede its previous snapshot.
        for month in months:
            ensure_folder(self.spark, f"{path}/{month}")
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="append")
        if self._listing is not None:
            self._listing.extend(self._commits_in(path, number, kind))

    def _current(self, commits: Sequence[_Commit], scope: Scope) -> DataFrame:
        return self._scan(commits, scope).select(*self.columns)

    def _scan(self, commits: Sequence[_Commit], scope: Scope) -> DataFrame:
        if not commits:
            return self._as_stored(self._nothing)
        reader = self.spark.read.schema(f"{self._schema}, {_METADATA_DDL}").option(
            "basePath", self.path
        )
        df = reader.parquet(*(commit.path for commit in commits))
        return scope.keep(scope.prune(df, "month", "_day"), col("_day"))


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Commits store only changed rows, and the latest takes precedence.

    A key's `day` must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: Column | None = None,
    ):
        super().__init__(spark, path, schema, day)
        self.keys = list(keys)

    def in_day_ranges(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Range-partition `df` by `day` and the `on` columns, and add the `FILE_ORDER` columns.

        A window over `FILE_ORDER` and `on` then shares its shuffle and sort with the write: rows that still have these
        columns are committed without repartitioning, unless the commit also includes deletes.
        """
        return self._dated(df.repartitionByRange(self._day, *on))

    def commit(
        self, number: int, df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert `df` (one row per key) and delete the `withdrawn` rows whose keys are not in `df`."""
        if self.has_commit(number):
            return
        if withdrawn is None:
            changes_df = self._as_stored(
                df, keep=FILE_ORDER if "_day" in df.columns else ()
            )
        else:
            changes_df = self._as_stored(df).unionByName(
                self._as_stored(withdrawn, withdrawn=True)
            )
        self._write(number, "part", changes_df)

    def merge(
        self,
        number: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        on: Sequence[str] | None = None,
    ) -> None:
        """Upsert `changes_df`, using `merge_fn` to reduce incoming and matching existing rows to one row per key.

        Rows are matched on the table keys. If `on` gives coarser join keys, the result replaces each matched group.
        """
        if self.is_first(number) or self.has_commit(number):
            self.commit(number, changes_df)
            return
        with cached(changes_df.select(*self.columns)) as incoming_df:
            existing_df = self.read(before=number, scope=self.scope_of(incoming_df))
            matched_df = join_null_safe(
                existing_df,
                incoming_df.select(*(on or self.keys)),
                on or self.keys,
                "left_semi",
            )
            self.commit(
                number,
                merge_fn(matched_df.unionByName(incoming_df)),
                withdrawn=matched_df if on else None,
            )

    def replace(self, number: int, df: DataFrame, scope: Scope = FULL_SCOPE) -> None:
        """Replace the rows in `scope` with `df` (one row per key), writing only the differences."""
        if self.is_first(number) or self.has_commit(number):
            self.commit(number, df)
            return
        # Rows in both the input and the table are unchanged; rows only in the table are written as tombstones.
        union_df = self._as_stored(df).unionByName(
            self._as_stored(self.read(number, scope), withdrawn=True)
        )
        counts_df = union_df.groupBy(*self.columns).agg(
            expr("any(_withdrawn) AS _withdrawn"), expr("count(*) AS _seen")
        )
        self._write(number, "part", counts_df.filter("_seen = 1").drop("_seen"))

    def _current(self, commits: Sequence[_Commit], scope: Scope) -> DataFrame:
        base_count = max(sum(commit.is_full for commit in commits), 1)
        if len(commits) <= base_count:
            current_df = self._scan(commits, scope)
        elif scope is not FULL_SCOPE:
            current_df = self._last_change(self._scan(commits, scope))
        else:
            # The snapshots (or the first commit, if none) hold most rows; an anti join avoids aggregating them.
            base_df = self._scan(commits[:base_count], scope)
            changes_df = self._scan(commits[base_count:], scope)
            unchanged_df = join_null_safe(
                base_df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            current_df = union_all([unchanged_df, self._last_change(changes_df)])
        return current_df.filter("NOT _withdrawn").select(*self.columns)

    def _last_change(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key. Within a commit, an upsert takes precedence over a delete."""
        ranked_df = changes_df.selectExpr(
            *self.columns, "_withdrawn", "2 * commit - int(_withdrawn) AS _rank"
        )
        return latest_per_key(ranked_df, self.keys, ["_rank"])
