"""End-to-end ETL jobs that load data from the remote APIs into a warehouse table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from airshed.functions.times import day_before, in_utc, run_date, run_stamp
from airshed.operators.frames import create_empty_df, union_all
from airshed.plans.daily_history import DailyHistory
from airshed.plans.daily_table import find_missing_ranges
from airshed.plans.extract import Extractor
from airshed.plans.snapshot import merge_air_and_weather
from airshed.schemas import DAILY_DDL, SNAPSHOT_TYPES
from airshed.sinks.archive import as_raw_files, read_archive
from airshed.sinks.commits import AppendTable
from airshed.sinks.files import write_clean_records, write_run_report
from airshed.sinks.warehouse import WarehouseTable
from airshed.sources.documents import pivot_latest_by_source
from airshed.sources.services import (
    CURRENT_SOURCES,
    HISTORY_SOURCES,
    split_ranges_by_month,
)
from airshed.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Schema of the snapshot table written by scheduled runs. The reply and run IDs record each row's lineage.
_SNAPSHOT_TABLE_TYPES = {
    "station_id": "bigint",
    **SNAPSHOT_TYPES,
    "air_reply_id": "bigint",
    "weather_reply_id": "bigint",
    "run_id": "string",
    "run_date": "date",
}
_OUTCOME_EXPR = """
    CASE WHEN failure IS NULL THEN 'loaded'
         WHEN startswith(failure, 'bad_time') THEN 'bad_time'
         ELSE 'fetch_failed' END"""


def count_outcomes(df: DataFrame) -> dict[str, int]:
    """Return the row count for each value of the low-cardinality `outcome` column."""
    return dict(df.groupBy("outcome").count().collect())


def is_within_failure_threshold(
    outcomes: Mapping[str, int], success_outcome: str, tolerated_share: float
) -> bool:
    """Return whether the fraction of outcomes other than `success_outcome` is at most `tolerated_share`."""
    total = sum(outcomes.values())
    return total - outcomes.get(success_outcome, 0) <= tolerated_share * total


@dataclass(frozen=True)
class EtlRunResult:
    """Result of a scheduled run: each station's `outcome` and stored row, plus station counts by outcome."""

    stations: DataFrame
    outcomes: dict[str, int]

    def succeeded(self, tolerated_share: float = 0.0) -> bool:
        """Return whether the station failure rate is at most `tolerated_share`."""
        return is_within_failure_threshold(self.outcomes, "loaded", tolerated_share)


def run_etl(
    extractor: Extractor, run_time: datetime, table: WarehouseTable
) -> EtlRunResult:
    """Fetch and archive current air and weather data, merge them, write the clean dataset and append to `table`.

    Each station's outcome is `loaded`, `fetch_failed` or `bad_time`; see `reports/etl_<stamp>` for details. Only
    this run's documents are merged, so a failed fetch never loads a stale snapshot. This function is not idempotent:
    every call appends. Use `catch_up` if a run may be retried.
    """
    spark = extractor.spark
    folder = extractor.folder
    stamp = run_stamp(run_time)
    table.create(spark, _SNAPSHOT_TABLE_TYPES, partition_by=["run_date"])
    run_id = _new_run_id(run_time)
    snapshots = materialize(_fetch_snapshots(extractor, run_time, run_id))
    valid_df = snapshots.filter("outcome = 'loaded'")
    outcome_counts, *_ = run_concurrently(
        spark,
        lambda: count_outcomes(snapshots),
        lambda: write_clean_records(
            valid_df.select("station_id", *SNAPSHOT_TYPES), folder, "merged", stamp
        ),
        lambda: write_run_report(
            snapshots.select("station_id", "outcome", "failure"), folder, "etl", stamp
        ),
    )
    # Append last, because it is the only step that is not idempotent.
    table.append(valid_df.select(*_SNAPSHOT_TABLE_TYPES))
    logger.info("Run %s into %s: %s", run_id, table.name, outcome_counts)

    stored_df = table.read(spark).filter(
        f"run_date = DATE '{run_date(run_time)}' AND run_id = '{run_id}'"
    )
    stored_df = stored_df.selectExpr(
        "station_id", "'loaded' AS outcome", *SNAPSHOT_TYPES
    )
    failed_df = snapshots.filter("outcome != 'loaded'").select("station_id", "outcome")
    return EtlRunResult(union_all([stored_df, failed_df]), outcome_counts)


def catch_up(
    extractor: Extractor,
    run_times: Iterable[datetime],
    table: WarehouseTable,
    on_appended: Callable[[date], None] = lambda run_date: None,
) -> list[date]:
    """Execute unfinished daily runs in chronological order and return their dates.

    A run is committed to `finished_runs` only after its rows are appended and `on_appended` has returned. If the job
    is interrupted before the commit, the next call resumes that run from its archived documents and appends only
    the stations missing from the table.
    """
    spark = extractor.spark
    extractor = replace(extractor, reuse_finished=True)
    run_log = AppendTable(
        spark,
        f"{extractor.folder}/finished_runs",
        "run_date date, finished_at timestamp",
    )
    table.create(spark, _SNAPSHOT_TABLE_TYPES, partition_by=["run_date"])
    processed_dates = []
    for run_time in sorted(map(in_utc, run_times)):
        day = run_date(run_time)
        if run_log.has_commit(day.toordinal()):
            logger.info("The run of %s is finished already", day)
            continue
        valid_df = _fetch_snapshots(extractor, run_time, _new_run_id(run_time)).filter(
            "outcome = 'loaded'"
        )
        existing_df = table.read(spark).filter(f"run_date = DATE '{day}'")
        table.append(
            valid_df.join(existing_df, "station_id", "left_anti").select(
                *_SNAPSHOT_TABLE_TYPES
            )
        )
        on_appended(day)
        run_log.commit(
            day.toordinal(),
            spark.sql(f"SELECT DATE '{day}' AS run_date, now() AS finished_at"),
        )
        logger.info("Finished the run of %s", day)
        processed_dates.append(day)
    return processed_dates


def run_backfill(
    extractor: Extractor,
    run_time: datetime,
    start: date,
    end: date | None,
    table: WarehouseTable,
    monthly: bool = False,
) -> None:
    """Fetch and archive history from `start` to `end` (the run date if None), then append daily rows to `table`."""
    extractor.history(run_time, start, end, monthly)
    load_archived_history(extractor.spark, extractor.folder, run_stamp(run_time), table)


def backfill_missing_days(
    extractor: Extractor,
    run_time: datetime,
    start: date,
    end: date | None,
    table: WarehouseTable,
) -> None:
    """Backfill the days missing from `table` between `start` and `end` (yesterday if None), in monthly chunks.

    Rerunning retries failed ranges without creating duplicates.
    """
    spark = extractor.spark
    stations = extractor.stations
    existing_df = (
        table.read(spark) if table.exists(spark) else create_empty_df(spark, DAILY_DDL)
    )
    gaps = find_missing_ranges(
        stations, existing_df, start, end or day_before(run_time)
    )
    extractor.history_of(
        split_ranges_by_month(gaps.join(stations, "station_id")), run_time
    )
    load_archived_history(spark, extractor.folder, run_stamp(run_time), table)


def load_archived_history(
    spark: SparkSession, folder: str, stamp: str, table: WarehouseTable
) -> None:
    """Append daily rows from the backfill archived under `stamp` to `table`, without refetching.

    Stations with incomplete or malformed archived documents are reported in `reports/backfill_failures_<stamp>`.
    Fetch failures are listed separately in the extraction report.
    """
    history = DailyHistory.from_documents(
        _pair_documents(read_archive(spark, folder, stamp), HISTORY_SOURCES)
    )
    run_concurrently(
        spark,
        lambda: table.append_by_month(history.joined(), col("date")),
        lambda: write_run_report(
            history.failures(), folder, "backfill_failures", stamp
        ),
    )
    logger.info("Appended the backfill of %s to %s", stamp, table.name)


def _new_run_id(run_time: datetime) -> str:
    return f"{run_stamp(run_time)}_{uuid.uuid4().hex[:12]}"


def _pair_documents(requests: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Pivot archived documents to one row per station and date range. Failed requests contribute only their keys."""
    files = as_raw_files(requests.filter(col("source").isin(*sources)))
    documents = files.withColumn("source", expr("if(content IS NULL, NULL, source)"))
    return pivot_latest_by_source(documents, sources, keys=["station_id", "start_date"])


def _fetch_snapshots(
    extractor: Extractor, run_time: datetime, run_id: str
) -> DataFrame:
    """Fetch current data and return one row per station with `outcome`, `failure` and the snapshot table columns."""
    merged_df = merge_air_and_weather(
        _pair_documents(extractor.current(run_time), CURRENT_SOURCES)
    )
    return merged_df.withColumnsRenamed(
        {"air_id": "air_reply_id", "weather_id": "weather_reply_id"}
    ).withColumns(
        {
            "outcome": expr(_OUTCOME_EXPR),
            "run_id": lit(run_id),
            "run_date": lit(run_date(run_time)),
        }
    )
