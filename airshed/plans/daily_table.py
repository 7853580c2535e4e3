"""Daily table maintenance: compaction, upserts, version history, gap detection and previews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, expr, lag

from airshed.functions.values import null_non_finite
from airshed.operators.latest import top_n_per_key, latest_per_key
from airshed.operators.versions import build_version_history
from airshed.schemas import (
    AIR_MEASURES,
    DAILY_DDL,
    DAILY_MEASURES,
    DAILY_MEASURES_DDL,
    DAILY_WEATHER,
    DAILY_WEATHER_FIELDS,
    DAY_KEY,
)
from airshed.sinks.commits import AppendTable, KeyedTable
from airshed.sources.documents import with_series_document
from airshed.sources.services import DAILY_SOURCES
from airshed.workspace import materialize, run_concurrently

_COMPACTED_DDL = f"station_id bigint, date date, row_id bigint, copies bigint, first_loaded_at timestamp, {DAILY_MEASURES_DDL}"
_UNDATED_DDL = (
    f"row_id bigint, station_id bigint, loaded_at timestamp, {DAILY_MEASURES_DDL}"
)
_REJECTED_DDL = "reply_id bigint, station_id bigint, source string, date date, status int, reason string"
_REPLY_FIELDS = {name: DAILY_WEATHER_FIELDS.get(name, name) for name in DAILY_MEASURES}
_REJECTION_REASON_EXPR = """
    CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
         WHEN document IS NULL THEN 'bad_json'
         WHEN start_date IS NULL OR NOT document.daily.time <=> array(string(start_date)) THEN 'wrong_days' END"""


def compact_loads(daily_warehouse: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate the append-only table into `compacted`, keeping the latest load per station-day, and return it.

    The new table is committed atomically. Rows with a null date are written to `undated`.
    """
    spark = daily_warehouse.sparkSession
    aggregates = expr("count(*) AS copies"), expr("min(loaded_at) AS first_loaded_at")
    days = latest_per_key(
        null_non_finite(daily_warehouse.filter("date IS NOT NULL")),
        DAY_KEY,
        ["row_id"],
        *aggregates,
    )
    compacted = KeyedTable(spark, f"{output_dir}/compacted", _COMPACTED_DDL, DAY_KEY)
    undated = KeyedTable(spark, f"{output_dir}/undated", _UNDATED_DDL, ["row_id"])
    run_concurrently(
        spark,
        lambda: compacted.replace(compacted.next_number(), days),
        lambda: undated.replace(
            undated.next_number(), daily_warehouse.filter("date IS NULL")
        ),
    )
    return compacted.read()


def current_daily_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the target table for daily upserts. `change` records the last operation applied to each row."""
    return KeyedTable(
        spark,
        f"{output_dir}/daily",
        f"{DAILY_DDL}, change string",
        DAY_KEY,
        col("date"),
    )


def seed_daily_table(days: DataFrame, output_dir: str) -> None:
    """Seed `current_daily_table` with existing station-days, marked as `kept`. Repeated calls are no-ops."""
    current_daily_table(days.sparkSession, output_dir).commit(
        0, days.selectExpr("*", "'kept' AS change")
    )


def parse_daily_replies(responses: DataFrame) -> DataFrame:
    """Parse the daily API responses into measures, with a rejection `reason` for invalid responses."""
    daily = responses.filter(col("source").isin(*DAILY_SOURCES))
    parsed = with_series_document(
        daily, "document", "payload", "daily", _REPLY_FIELDS.values()
    )
    return null_non_finite(
        parsed.selectExpr(
            "reply_id",
            "station_id",
            "source",
            "start_date AS date",
            "status",
            f"{_REJECTION_REASON_EXPR} AS reason",
            *(
                f"get(document.daily.{field}, 0) AS {name}"
                for name, field in _REPLY_FIELDS.items()
            ),
        )
    )


def upsert_daily_replies(responses: DataFrame, output_dir: str) -> DataFrame:
    """Upsert fetched days into `current_daily_table` and return it. Append invalid responses to `rejected_replies`.

    A station-day is upserted only if it has both air and weather data, and it replaces the entire existing row.
    """
    spark = responses.sparkSession
    parsed = materialize(parse_daily_replies(responses))

    def get_latest_valid(source: str, measures: tuple[str, ...]) -> DataFrame:
        valid = parsed.filter(f"reason IS NULL AND source = '{source}'").select(
            *DAY_KEY, "reply_id", *measures
        )
        return latest_per_key(valid, DAY_KEY, ["reply_id"]).drop("reply_id")

    days = get_latest_valid("daily_air", AIR_MEASURES).join(
        get_latest_valid("daily_weather", DAILY_WEATHER), DAY_KEY
    )
    table = current_daily_table(spark, output_dir)
    existing = table.read(
        scope=table.scope_of(parsed.filter("reason IS NULL"))
    ).selectExpr(*DAY_KEY, "true AS existed")
    changes = days.join(existing, DAY_KEY, "left").selectExpr(
        "*", "if(existed, 'updated', 'inserted') AS change"
    )
    rejected = AppendTable(spark, f"{output_dir}/rejected_replies", _REJECTED_DDL)
    run_concurrently(
        spark,
        lambda: table.commit(table.next_number(), changes),
        lambda: rejected.append(parsed.filter("reason IS NOT NULL")),
    )
    return table.read()


def build_daily_version_history(
    daily_warehouse: DataFrame, piece_rows: int = 25_000
) -> DataFrame:
    """Build the SCD Type 2 history of each station-day, with a version and validity interval per change of measures."""
    loads = null_non_finite(daily_warehouse.filter("date IS NOT NULL"))
    versions = build_version_history(
        loads, DAY_KEY, "loaded_at", "row_id", DAILY_MEASURES, piece_rows
    )
    return versions.selectExpr(
        *DAY_KEY,
        "version",
        "row_id",
        "row_count AS loads",
        "valid_from",
        "valid_to",
        *DAILY_MEASURES,
    )


def find_missing_ranges(
    stations: DataFrame, daily_warehouse: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each station's missing date ranges from `start` to `end` inclusive, for use in backfill requests."""
    start_sql = f"DATE '{start}'"
    end_sql = f"DATE '{end}'"
    existing = (
        daily_warehouse.filter(f"date BETWEEN {start_sql} AND {end_sql}")
        .select(*DAY_KEY)
        .distinct()
    )
    # A sentinel date one day past the end closes each station's trailing gap.
    dates = existing.unionByName(
        stations.selectExpr("station_id", f"date_add({end_sql}, 1) AS date")
    )
    previous_date = lag("date").over(Window.partitionBy("station_id").orderBy("date"))
    gaps = dates.withColumn("previous", previous_date).selectExpr(
        "station_id",
        f"coalesce(date_add(previous, 1), {start_sql}) AS start_date",
        "date_sub(date, 1) AS end_date",
    )
    missing_ranges = gaps.filter("start_date <= end_date").join(
        stations, "station_id", "left_semi"
    )
    return missing_ranges.selectExpr("*", "date_diff(end_date, start_date) + 1 AS days")


def preview_daily_table(daily_warehouse: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each station's first `num_rows` rows by date, including duplicate loads, as a post-run sanity check."""
    first_rows = top_n_per_key(
        daily_warehouse, ["station_id"], [asc_nulls_last("date"), "row_id"], num_rows
    )
    return null_non_finite(
        first_rows.select("station_id", "position", "row_id", "date", *DAILY_MEASURES)
    )
