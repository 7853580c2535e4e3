"""Scopes that limit incremental processing to a subset of a stored table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, lag, lit, unix_date

from airshed.operators.frames import broadcast_if_small

_MAX_RANGES = 16


@dataclass(frozen=True)
class Scope:
    """A filter on station-days, stations or days. The default scope matches all rows.

    `wanted` holds the filter keys (`station_id`, `day`, or both) and is not collected to the driver. `ranges` holds a
    few date ranges covering those keys, used for data skipping. The bounds are days since the Unix epoch, because a
    faulty clock can produce dates outside Python's supported range.
    """

    wanted: DataFrame | None = None
    ranges: tuple[tuple[int, int], ...] | None = None

    @classmethod
    def of(cls, df: DataFrame, day: Column) -> Scope:
        """Build a scope from the station-days in `df`. `day` must be non-null. The ranges exclude the largest gaps."""
        station_days_df = df.select("station_id", day.alias("day"))
        days_df = station_days_df.select(unix_date("day").alias("day")).distinct()
        # Wrap around so that the earliest day has the latest day as its predecessor.
        previous_day = coalesce(
            lag("day").over(Window.orderBy("day")),
            F.max("day").over(Window.partitionBy()),
        )
        gaps_df = days_df.withColumn("before", previous_day).filter("day - before != 1")
        largest_gaps = gaps_df.orderBy(
            expr("day > before"), expr("before - day"), "day"
        ).take(_MAX_RANGES)
        starts = sorted(gap.day for gap in largest_gaps)
        ends = sorted(gap.before for gap in largest_gaps)
        return cls(station_days_df.distinct(), tuple(zip(starts, ends)))

    @classmethod
    def of_stations(cls, df: DataFrame) -> Scope:
        """Build a scope covering all days for the stations in `df`."""
        return cls(broadcast_if_small(df.select("station_id").distinct(), lit(16)))

    def of_all_stations(self) -> Scope:
        """Return a scope covering the same days for all stations."""
        return (
            self
            if self.wanted is None
            else Scope(self.wanted.select("day").distinct(), self.ranges)
        )

    def widened(self, earlier: int = 0, later: int = 0) -> Scope:
        """Return a scope that also covers `earlier` days before and `later` days after each day."""
        if self.ranges is None:
            return self
        exploded_df = self.wanted.selectExpr(
            "*", f"explode(sequence({-earlier}, {later})) AS shift"
        )
        ranges = tuple((start - earlier, end + later) for start, end in self.ranges)
        return Scope(
            exploded_df.withColumn("day", date_add("day", "shift")).drop("shift"),
            ranges,
        )

    def keep(self, df: DataFrame, day: Column) -> DataFrame:
        """Filter `df` to the rows whose station and `day` are in scope."""
        if self.wanted is None:
            return df
        join_keys = {"station_id": col("station_id"), "day": day}
        keys_df = self.wanted.toDF(*(f"_wanted_{name}" for name in self.wanted.columns))
        return df.join(
            keys_df,
            [join_keys[name] == col(f"_wanted_{name}") for name in self.wanted.columns],
            "left_semi",
        )

    def prune(self, df: DataFrame, month_col: str, day_col: str) -> DataFrame:
        """Filter on date literals to allow partition pruning on `month_col` and predicate pushdown on `day_col`."""
        if self.ranges is None:
            return df
        date_ranges = [
            [f"date_from_unix_date({epoch_day})" for epoch_day in bounds]
            for bounds in self.ranges
        ]
        month_filters = (
            f"{month_col} BETWEEN trunc({start}, 'month') AND {end}"
            for start, end in date_ranges
        )
        day_filters = (
            (
                f"{day_col} = {start}"
                if start == end
                else f"{day_col} BETWEEN {start} AND {end}"
            )
            for start, end in date_ranges
        )
        return df.filter(" OR ".join(month_filters) or "false").filter(
            " OR ".join(day_filters) or "false"
        )


FULL_SCOPE = Scope()
