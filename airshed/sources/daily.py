"""Read the latest, deduplicated state of the append-only daily table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import null_non_finite
from airshed.operators.latest import latest_per_key
from airshed.schemas import DAILY_MEASURES, DAY_KEY
from airshed.sources.tables import read_table


def station_days(
    daily_warehouse_df: DataFrame, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Return the last appended row for each station and date, replacing non-finite values with null.

    After deduplication a station has at most 366 rows per year, regardless of how often it was loaded. This makes it
    safe for the daily reports to process a station's entire history in a single task.
    """
    daily_df = daily_warehouse_df.filter("date IS NOT NULL").selectExpr(
        *DAY_KEY, "row_id", *measures
    )
    return latest_per_key(null_non_finite(daily_df), DAY_KEY, ["row_id"])


def read_station_days(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Read the daily table from `data_dir` and deduplicate it with `station_days`."""
    return station_days(read_table(spark, data_dir, "daily_warehouse"), measures)
