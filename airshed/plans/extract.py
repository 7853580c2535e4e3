"""Extraction: plan a run's requests, send them, and archive the accepted replies.

Documents are archived before any transformation. All downstream steps read from the archive, so losing an executor
or rerunning a transform never resends a request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from airshed.functions.sphere import has_valid_coordinates
from airshed.functions.times import format_stamp, run_date, run_stamp
from airshed.operators.frames import get_shuffle_partitions, union_all
from airshed.operators.latest import latest_per_key
from airshed.sinks.archive import (
    read_archive,
    write_stamp,
    overwrite_archive_partitions,
)
from airshed.sinks.commits import AppendTable
from airshed.sinks.files import has_run_report, report_path, write_run_report
from airshed.sources import services
from airshed.sources.replies import REQUEST_KEY, classify_replies
from airshed.sources.services import (
    DEFAULT_ENDPOINTS,
    REPLY_DDL,
    Endpoints,
    Fetcher,
    build_requests,
)
from airshed.workspace import materialize, run_concurrently

_OUTCOME_EXPR = """
    CASE WHEN verdict = 'accepted' THEN 'archived'
         WHEN verdict = 'bad_json' THEN 'bad_json'
         WHEN reply_id IS NULL AND status IS NULL AND error IS NULL THEN 'no_reply'
         ELSE 'http_error' END"""
_REJECTED_COLUMNS = (
    *REQUEST_KEY,
    "url",
    "outcome",
    "reply_id",
    "status",
    "error",
    "payload",
)
_REJECTED_DDL = f"station_id bigint, source string, start_date date, end_date date, url string, outcome string, {REPLY_DDL}"


def plan_requests(
    ranges: DataFrame, sources: Sequence[str], endpoints: Endpoints = DEFAULT_ENDPOINTS
) -> DataFrame:
    """Build one request per source and date range for each station with valid coordinates, without sending any."""
    valid_df = ranges.filter(has_valid_coordinates())
    requests = union_all(
        build_requests(valid_df, source, endpoints) for source in sources
    )
    return requests.select(*REQUEST_KEY, "url", "timeout_seconds")


@dataclass(frozen=True)
class Extractor:
    """Extracts data for all `stations` using `fetch` and archives it under `folder`.

    Each run returns one row per request, with its `outcome`:

    - `archived`: the row has the document's `stamp`, `object_key` and `payload`, as read back from the archive.
    - `no_reply`, `http_error`, `bad_json`: the fetch failed.
    - `skipped`: the request was not sent because the station's previous source failed.

    Requests that were not archived are recorded in `reports/rejected_<run>_<stamp>`. A second run in the same minute
    overwrites the first. If `reuse_finished` is set, a completed run is read back instead of being fetched again.
    """

    stations: DataFrame
    fetch: Fetcher
    folder: str
    endpoints: Endpoints = DEFAULT_ENDPOINTS
    reuse_finished: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.stations.sparkSession

    def current(self, run_time: datetime) -> DataFrame:
        """Fetch current air quality, then current weather."""
        today = run_date(run_time)
        ranges = services.with_date_range(self.stations, today, today)
        return self._run(
            "current", ranges, services.CURRENT_SOURCES, run_stamp(run_time)
        )

    def previous_day(self, run_time: datetime) -> DataFrame:
        """Fetch daily air quality, then daily weather, for the day before the run."""
        ranges = services.previous_day(self.stations, run_date(run_time))
        return self._run("daily", ranges, services.DAILY_SOURCES, run_stamp(run_time))

    def history(
        self,
        run_time: datetime,
        start: date,
        end: date | None = None,
        monthly: bool = False,
    ) -> DataFrame:
        """Fetch daily weather, then hourly air quality, from `start` to `end` (the run date if None).

        If `monthly` is set, split the date range into monthly chunks.
        """
        ranges = services.with_date_range(
            self.stations, start, end or run_date(run_time)
        )
        return self.history_of(
            services.split_ranges_by_month(ranges) if monthly else ranges, run_time
        )

    def history_of(self, ranges: DataFrame, run_time: datetime) -> DataFrame:
        """Fetch history for per-station date ranges, given by `start_date` and `end_date`."""
        return self._run(
            "history", ranges, services.HISTORY_SOURCES, run_stamp(run_time)
        )

    def _run(
        self, run_name: str, ranges: DataFrame, sources: Sequence[str], stamp: str
    ) -> DataFrame:
        report_name = f"rejected_{run_name}"
        if not (
            self.reuse_finished
            and has_run_report(self.spark, self.folder, report_name, stamp)
        ):
            rejected_df = self._fetch_and_archive(ranges, sources, stamp)
            # The report is written last, so it also serves as the extraction's completion marker.
            write_run_report(rejected_df, self.folder, report_name, stamp)
        archived_df = read_archive(self.spark, self.folder, stamp).filter(
            col("source").isin(*sources)
        )
        rejected_df = self.spark.read.schema(_REJECTED_DDL).parquet(
            report_path(self.folder, report_name, stamp)
        )
        requests = union_all(
            [
                archived_df.withColumn("outcome", lit("archived")),
                rejected_df.drop("payload"),
            ]
        )
        return requests.select(
            *REQUEST_KEY,
            "outcome",
            "reply_id",
            "status",
            "error",
            "stamp",
            "object_key",
            "payload",
        )

    def _fetch_and_archive(
        self, ranges: DataFrame, sources: Sequence[str], stamp: str
    ) -> DataFrame:
        """Fetch and archive sources in order, skipping ranges that already failed, and return the rejected requests."""
        pending_df = ranges
        write_tasks = []
        rejected_dfs = []
        for index, source in enumerate(sources):
            replies = classify_replies(
                self.fetch(build_requests(pending_df, source, self.endpoints))
            )
            results = materialize(replies.withColumn("outcome", expr(_OUTCOME_EXPR)))
            accepted_df = results.filter("outcome = 'archived'")
            failed_df = results.filter("outcome != 'archived'")
            write_tasks.append(
                partial(write_stamp, accepted_df, self.folder, source, stamp)
            )
            rejected_dfs.append(failed_df)
            for skipped_source in sources[index + 1 :]:
                rejected_dfs.append(
                    failed_df.selectExpr(
                        *ranges.columns,
                        f"'{skipped_source}' AS source",
                        "'skipped' AS outcome",
                    )
                )
            pending_df = accepted_df.select(*ranges.columns)
        run_concurrently(self.spark, *write_tasks)
        return union_all(rejected_dfs).select(*_REJECTED_COLUMNS)


def archive_replies(replies: DataFrame, folder: str) -> DataFrame:
    """Rebuild the archive from recorded replies, partitioned by capture minute, and read it back.

    Accepted replies are deduplicated to the latest per station, source and minute; `writes` holds the count before
    deduplication. Rejected replies are appended to the `rejected_replies` table. Partitions not present in the input
    are left unchanged.
    """
    spark = replies.sparkSession
    classified_df = materialize(
        classify_replies(replies).withColumn("stamp", format_stamp("captured_at"))
    )
    keys = ["source", "stamp", "station_id"]
    latest_df = latest_per_key(
        classified_df.filter("verdict = 'accepted'"),
        keys,
        ["reply_id"],
        expr("count(*) AS writes"),
    )
    rejected_df = classified_df.filter("verdict != 'accepted'")
    rejected_table = AppendTable(
        spark, f"{folder}/rejected_replies", rejected_df.schema.toNullable().toDDL()
    )
    run_concurrently(
        spark,
        # Range partitioning writes one file for a low-volume minute and spreads a high-volume one across many tasks.
        lambda: overwrite_archive_partitions(
            latest_df.repartitionByRange(get_shuffle_partitions(spark), *keys), folder
        ),
        lambda: rejected_table.append(rejected_df),
    )
    return read_archive(spark, folder)
