"""Write typed tables of readings, with rejected rows stored in separate outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc_nulls_last,
    expr,
    first,
    isnull,
    lag,
    pmod,
    rank,
    xxhash64,
)

from airshed.functions.values import aliased_fields
from airshed.operators.frames import get_shuffle_partitions, union_all
from airshed.operators.latest import latest_per_key
from airshed.schemas import (
    AIR_MEASURES,
    DAILY_WEATHER_FIELDS,
    FEED_POLLUTANTS,
    SNAPSHOT_AIR_FIELDS,
    SNAPSHOT_WEATHER,
    columns_ddl,
)
from airshed.sinks.commits import FILE_ORDER, AppendTable, KeyedTable
from airshed.sinks.files import repartition_for_write, write_output, write_outputs
from airshed.sources.feed import feed_polls
from airshed.sources.history import (
    daily_weather,
    hourly_air,
    unusable_air,
    unusable_weather,
)
from airshed.sources.polls import air_polls, readings, weather_polls, deduplicate_polls
from airshed.workspace import run_concurrently

_POLL_COUNT_EXPR = "count(DISTINCT doc_id) AS polls"
_HOUR_KEY = ["station_id", "time"]
_HOURLY_DDL = (
    "station_id bigint, time timestamp_ntz, occurrence int, origin string, doc_id bigint, slot bigint, "
    + columns_ddl(AIR_MEASURES, "double")
)
_HOURLY_PROBLEMS_DDL = (
    "source string, doc_id bigint, station_id bigint, pos int, defect string"
)
_BUCKETS_PER_PARTITION = 8


def write_air_table(air_current: DataFrame, folder: str) -> DataFrame:
    """Write `air_readings`: one row per air quality document, with both local time labelled as UTC and actual UTC."""
    air_readings = air_polls(air_current).select(
        "doc_id",
        "station_id",
        "local_time",
        "timestamp",
        expr("instant AS true_utc"),
        *aliased_fields(SNAPSHOT_AIR_FIELDS),
    )
    return write_output(deduplicate_polls(air_readings), folder, "air_readings")


def write_weather_table(weather_current: DataFrame, folder: str) -> DataFrame:
    """Write `weather_readings`, one row per station and instant; rows with a null `instant` go to `quarantine`."""
    polls = weather_polls(weather_current)
    weather_readings = readings(polls, "instant", expr(_POLL_COUNT_EXPR)).select(
        "station_id", "instant", "local_time", "doc_id", *SNAPSHOT_WEATHER, "polls"
    )
    reason = expr("if(local_time IS NULL, 'bad_time', 'bad_offset')")
    rejected = polls.filter("instant IS NULL").withColumn("reason", reason)
    return write_outputs(
        folder,
        weather_readings=weather_readings,
        quarantine=repartition_for_write(rejected),
    )["weather_readings"]


def write_feed_table(station_feed: DataFrame, folder: str) -> DataFrame:
    """Write `feed_readings`, one row per station and instant; errors and invalid timestamps go to `quarantine`."""
    polls = feed_polls(station_feed)
    feed_readings = readings(polls, "instant", expr(_POLL_COUNT_EXPR)).selectExpr(
        "station_id",
        "instant AS timestamp",
        "doc_id",
        "polls",
        "city",
        "dominant_pollutant",
        "aqi",
        *FEED_POLLUTANTS,
    )
    reason = expr("if(status = 'ok', 'bad_time', 'error_reply')")
    rejected = polls.filter("instant IS NULL").withColumn("reason", reason)
    return write_outputs(
        folder, feed_readings=feed_readings, quarantine=repartition_for_write(rejected)
    )["feed_readings"]


def unnest_air_history(air_history: DataFrame, folder: str) -> DataFrame:
    """Return a row per hour of every usable document, and list the others in `unusable_documents`."""
    write_output(
        repartition_for_write(unusable_air(air_history)), folder, "unusable_documents"
    )
    return hourly_air(air_history)


def unnest_weather_history(weather_history: DataFrame, folder: str) -> DataFrame:
    """Return a row per day of every usable document, with all measures, and list the others in `unusable_documents`."""
    write_output(
        repartition_for_write(unusable_weather(weather_history)),
        folder,
        "unusable_documents",
    )
    return daily_weather(weather_history, list(DAILY_WEATHER_FIELDS))


def hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the hourly air quality table. `occurrence` distinguishes rows for a local time that occurred twice.

    `slot` distinguishes them in the source data: it is the array position in a document, or the UTC offset of a poll.
    """
    return KeyedTable(
        spark,
        f"{folder}/hourly_air",
        _HOURLY_DDL,
        [*_HOUR_KEY, "occurrence"],
        expr("CAST(time AS DATE)"),
    )


def merge_hourly_air(
    air_history: DataFrame, air_current: DataFrame, folder: str
) -> DataFrame:
    """Upsert history documents and live polls into the hourly table, and return the full table.

    History takes precedence over polls, and newer documents over older ones, regardless of merge order. Invalid
    documents and timestamps are recorded in the `hourly_problems` table.
    """
    spark = air_history.sparkSession
    hourly_history = hourly_air(air_history)
    polls = air_polls(air_current)
    history_rows = hourly_history.filter("time IS NOT NULL").selectExpr(
        *_HOUR_KEY,
        "'history' AS origin",
        "doc_id",
        "bigint(pos) AS slot",
        *AIR_MEASURES,
    )
    poll_rows = polls.filter("local_time IS NOT NULL").selectExpr(
        "station_id",
        "local_time AS time",
        "'poll' AS origin",
        "doc_id",
        "utc_offset_seconds AS slot",
        *AIR_MEASURES,
    )
    table = hourly_table(spark, folder)
    candidates = _deduplicate_dense_buckets(
        history_rows, _filter_latest_document
    ).unionByName(_deduplicate_dense_buckets(poll_rows, _latest_per_slot))
    changes = _deduplicate_hours(
        table.in_day_ranges(candidates, _HOUR_KEY), within=FILE_ORDER
    )
    problems_table = AppendTable(
        spark, f"{folder}/hourly_problems", _HOURLY_PROBLEMS_DDL
    )
    run_concurrently(
        spark,
        lambda: table.merge(
            table.next_number(),
            changes,
            lambda df: _deduplicate_hours(_latest_per_slot(df)),
            on=_HOUR_KEY,
        ),
        lambda: problems_table.append(_find_hourly_problems(air_history, air_current)),
    )
    return table.read().drop("slot")


def _find_hourly_problems(air_history: DataFrame, air_current: DataFrame) -> DataFrame:
    bad_time_exprs = ("doc_id", "station_id", "'bad_time' AS defect")
    invalid_hours = (
        hourly_air(air_history, [])
        .filter("time IS NULL")
        .selectExpr("'history_air' AS source", "pos", *bad_time_exprs)
    )
    invalid_polls = (
        air_polls(air_current, [])
        .filter("local_time IS NULL")
        .selectExpr("'air' AS source", *bad_time_exprs)
    )
    return union_all([unusable_air(air_history), invalid_hours, invalid_polls])


def _latest_per_slot(candidates: DataFrame) -> DataFrame:
    return latest_per_key(candidates, [*_HOUR_KEY, "origin", "slot"], ["doc_id"])


def _filter_latest_document(fetched: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy(*_HOUR_KEY).orderBy(desc_nulls_last("doc_id"))
    return (
        fetched.withColumn("choice", rank().over(recency_window))
        .filter("choice = 1")
        .drop("choice")
    )


def _deduplicate_dense_buckets(
    df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `deduplicate` early to station hash buckets where most rows have duplicate hour keys.

    The extra shuffle is only worthwhile for those buckets. Elsewhere an hour has fewer duplicates than its bucket has
    distinct hours, which is too few to skew a task. The estimate affects only performance, never the final result.
    """
    bucket = pmod(
        xxhash64("station_id"),
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    bucket_stats = df.groupBy(bucket.alias("bucket")).agg(
        expr("count(*) AS total"),
        approx_count_distinct(xxhash64(*_HOUR_KEY), rsd=0.1).alias("hours"),
    )
    dense_buckets = [
        row.bucket for row in bucket_stats.filter("total > 2 * hours").collect()
    ]
    # Rows with a null doc_id cannot be ranked. Always deduplicate them early so their values don't depend on the estimate.
    needs_early_dedup = bucket.isin(dense_buckets) | isnull("doc_id")
    return deduplicate(df.filter(needs_early_dedup)).unionByName(
        df.filter(~needs_early_dedup)
    )


def _deduplicate_hours(candidates: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep each station-hour's rows from the latest history document, falling back to the latest poll per offset.

    The remaining rows are numbered in `occurrence`. All steps share one sort that starts with the `within` columns,
    which must be functionally dependent on the time.
    """
    with_sort_keys = candidates.selectExpr(
        "*",
        "if(origin = 'history', doc_id, NULL) AS document",
        "if(origin = 'history', slot, NULL) AS pos",
    )
    # Daylight saving time has the larger UTC offset, so it sorts first.
    priority_window = Window.partitionBy(*within, *_HOUR_KEY).orderBy(
        desc_nulls_last("document"),
        "pos",
        desc_nulls_last("slot"),
        desc_nulls_last("doc_id"),
    )
    row_number = F.row_number().over(priority_window)
    latest_history_doc_id = first("document").over(
        priority_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_superseded = (
        expr("origin = 'poll'")
        & (row_number > 1)
        & lag("slot").over(priority_window).eqNullSafe(col("slot"))
    )
    deduplicated = with_sort_keys.withColumn(
        "chosen", col("document").eqNullSafe(latest_history_doc_id) & ~is_superseded
    ).filter("chosen")
    return deduplicated.withColumn("occurrence", row_number).drop(
        "document", "pos", "chosen"
    )
