"""Entry points that run the batch jobs against the tables in a data directory.

Fetches replay the recorded responses in `api_replies`, and the default run times match the recorded runs.
Each call writes to a new folder under `spark.checkpoint.dir`; call the underlying job to choose its output paths.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airshed.functions.json_text import parse_json
from airshed.functions.times import day_before, run_date
from airshed.operators.frames import repartition_if_few_splits
from airshed.plans import (
    daily_history,
    daily_table,
    drift,
    etl,
    load,
    publish,
    raw_zone,
    readings,
    retention,
    snapshot,
    true_time,
    weather_match,
)
from airshed.plans.extract import Extractor, archive_replies, plan_requests
from airshed.sinks.files import write_output
from airshed.sinks.warehouse import WarehouseTable
from airshed.sources import feed, services
from airshed.sources.daily import read_station_days, station_days
from airshed.sources.documents import source_files
from airshed.sources.live import LiveServices
from airshed.sources.replies import RecordedReplies, classify_replies
from airshed.sources.services import (
    BACKFILL_START,
    DEFAULT_ENDPOINTS,
    Endpoints,
    Fetcher,
)
from airshed.sources.tables import read_table, read_tables
from airshed.workspace import new_run_folder

RUN_TIME = datetime(2025, 4, 8, 6, tzinfo=UTC)
RETENTION_TIME = RUN_TIME + timedelta(minutes=30)
BACKFILL_TIME = datetime(2024, 1, 4, 6, tzinfo=UTC)


class _SimulatedFailure(Exception):
    """Raised deliberately to test a job's recovery after a failure."""


def _create_replay_extractor(
    spark: SparkSession, data_dir: str, job_name: str
) -> Extractor:
    stations, replies = read_tables(spark, data_dir, "stations", "api_replies")
    return Extractor(
        stations, RecordedReplies(replies), new_run_folder(spark, job_name)
    )


def _replay_source(
    spark: SparkSession, data_dir: str, source: str, start: date, end: date
) -> DataFrame:
    stations, replies = read_tables(spark, data_dir, "stations", "api_replies")
    requests = plan_requests(services.with_date_range(stations, start, end), [source])
    return classify_replies(RecordedReplies(replies)(requests))


def _read_files_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, data_dir, table_name), "file_id")


# API requests and responses


def daily_request_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the request URLs for each station's air quality and weather on the previous day.

    The previous day is the last complete one. Returning the requests as a table allows them to be inspected or
    counted before any are sent. Stations without valid coordinates are skipped.
    """
    date_ranges = services.previous_day(
        read_table(spark, data_dir, "stations"), run_date(run_time)
    )
    return plan_requests(date_ranges, services.DAILY_SOURCES)


def backfill_request_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the request URLs for each station's history up to the run date, split by month.

    A single request for the full range would return an ever-growing response, and one failure would lose all of it.
    """
    date_ranges = services.with_date_range(
        read_table(spark, data_dir, "stations"), BACKFILL_START, run_date(run_time)
    )
    return plan_requests(
        services.split_ranges_by_month(date_ranges), services.HISTORY_SOURCES
    )


def backfill_gap_requests(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each station's missing date ranges in the daily table, up to the previous day.

    This lets a backfill skip data that is already loaded. A day counts as present even if its values are null.
    """
    stations, loads = read_tables(spark, data_dir, "stations", "daily_warehouse")
    return daily_table.find_missing_ranges(
        stations, loads, BACKFILL_START, day_before(run_time)
    )


def gap_backfill_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the request URLs for only the days missing from the daily table.

    This is the incremental version of `backfill_request_plan`: each gap is split at month boundaries, and each
    resulting range becomes one air quality request and one weather request.
    """
    gaps = backfill_gap_requests(spark, data_dir, run_time).join(
        read_table(spark, data_dir, "stations"), "station_id"
    )
    return plan_requests(services.split_ranges_by_month(gaps), services.HISTORY_SOURCES)


def live_service_fetch(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    endpoints: Endpoints = DEFAULT_ENDPOINTS,
    fetch: Fetcher | None = None,
) -> DataFrame:
    """Send the daily run's requests from the executors and store each response or failure as a row.

    Requests use timeouts, retries and limited concurrency, so a slow service cannot stall the job and the cluster
    cannot overload the service. The default endpoints are placeholders that never respond, so using them records a
    failure in every row.
    """
    date_ranges = services.previous_day(
        read_table(spark, data_dir, "stations"), run_date(run_time)
    )
    replies = (fetch or LiveServices())(
        plan_requests(date_ranges, services.DAILY_SOURCES, endpoints)
    )
    return write_output(
        classify_replies(replies).drop("reply_id"),
        new_run_folder(spark, "live"),
        "replies",
    )


def source_air_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay and classify the previous day's air quality responses for stations with valid coordinates."""
    return _replay_source(
        spark, data_dir, "daily_air", day_before(run_time), day_before(run_time)
    )


def source_weather_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay and classify the previous day's weather responses for stations with valid coordinates."""
    return _replay_source(
        spark, data_dir, "daily_weather", day_before(run_time), day_before(run_time)
    )


def source_weather_history(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Replay and classify daily weather responses up to the run date for stations with valid coordinates."""
    return _replay_source(
        spark, data_dir, "history_weather", BACKFILL_START, run_date(run_time)
    )


def source_air_history(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Replay and classify hourly air quality responses up to the run date for stations with valid coordinates."""
    return _replay_source(
        spark, data_dir, "history_air", BACKFILL_START, run_date(run_time)
    )


def filter_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded response to determine whether it can be archived.

    The HTTP status alone is not enough: services also return truncated documents and HTML error pages with status 200.
    """
    return classify_replies(read_table(spark, data_dir, "api_replies")).drop("payload")


# Extraction and end-to-end runs


def extract_daily_archive(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Archive the previous day's air quality and weather for every station, and return one row per request.

    Failures are recorded in `outcome`, so one station never blocks the others; a failed air quality request skips only
    that station's weather request. `payload_bytes` is the size of the archived copy.
    """
    requests = _create_replay_extractor(spark, data_dir, "extract-daily").previous_day(
        run_time
    )
    requests_with_size = requests.withColumn(
        "payload_bytes", expr("bigint(octet_length(payload))")
    )
    return requests_with_size.select(
        "station_id",
        "source",
        "outcome",
        "reply_id",
        "status",
        "object_key",
        "payload_bytes",
    )


def extract_history_archive(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Archive every station's weather and air quality history up to the run date, and return one row per request.

    Weather is fetched first. If it fails, the much larger hourly air quality request is skipped, as its data could
    not be joined. `time_steps` counts the days or hours in the archived document, which helps spot short responses.
    """
    requests = _create_replay_extractor(spark, data_dir, "extract-history").history(
        run_time, BACKFILL_START
    )
    parsed_payload = parse_json(
        "payload", "hourly struct<time array<string>>, daily struct<time array<string>>"
    )
    return requests.withColumn("blocks", parsed_payload).selectExpr(
        "station_id",
        "source",
        "outcome",
        "reply_id",
        "object_key",
        "array_size(if(source = 'history_air', blocks.hourly.time, blocks.daily.time)) AS time_steps",
    )


def raw_archive_all_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw archive from all recorded responses, and list its contents with checksums.

    Use this to restore a lost archive. The SHA-256 is computed from the stored payload, so it can verify that a
    document was archived unchanged.
    """
    archived = archive_replies(
        read_table(spark, data_dir, "api_replies"), new_run_folder(spark, "archive")
    )
    return archived.selectExpr(
        "station_id",
        "object_key",
        "source",
        "stamp",
        "reply_id",
        "writes",
        "sha2(payload, 256) AS sha256",
    )


def full_etl_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the ETL pipeline once into a new table, and return each station's outcome and loaded row.

    This is the job to schedule: it fetches current air quality and weather, archives them, merges them into snapshots,
    writes the clean dataset and appends to the warehouse. Failed stations have null values.
    """
    extractor = _create_replay_extractor(spark, data_dir, "etl")
    return etl.run_etl(
        extractor, run_time, WarehouseTable.fresh(extractor.folder, "snapshots")
    ).stations


def etl_catch_up_after_stop(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test recovery: catch up on three daily runs, fail the second after its append, and restart twice.

    The failure is injected at the worst point: after the rows are appended but before the run is recorded. The
    returned table must still have one row per run and loaded station.
    """
    extractor = _create_replay_extractor(spark, data_dir, "catch-up")
    table = WarehouseTable.fresh(extractor.folder, "snapshots")
    run_times = [run_time - timedelta(days=days_ago) for days_ago in (2, 1, 0)]

    def fail_on_second_run(appended_date: date) -> None:
        if appended_date == run_date(run_times[1]):
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        etl.catch_up(extractor, run_times, table, on_appended=fail_on_second_run)
    etl.catch_up(extractor, run_times, table)
    etl.catch_up(extractor, run_times, table)
    return table.read(spark).select(
        "run_date",
        "station_id",
        "air_reply_id",
        "weather_reply_id",
        "timestamp",
        "pm25",
        "pm10",
        "temperature",
    )


def backfill_to_daily_table(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill a new daily table from the services and return it.

    Use this to load history for new stations: it is fetched and archived, air quality is averaged by day, and the days
    that also have weather are loaded.
    """
    extractor = _create_replay_extractor(spark, data_dir, "backfill")
    table = WarehouseTable.fresh(extractor.folder, "daily")
    etl.run_backfill(extractor, run_time, BACKFILL_START, run_date(run_time), table)
    return table.read(spark).drop("month")


# Raw-to-clean transforms


def snapshot_from_raw_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join each station's latest raw air quality document to its latest weather and write the result as clean JSON.

    Weather more than six hours from the air quality reading is not representative and is left null. Stations whose
    latest file is missing or malformed are excluded and reported.
    """
    files = read_table(spark, data_dir, "raw_files")
    return snapshot.run_snapshot(files, run_time, new_run_folder(spark, "snapshot"))


def feed_snapshot_from_raw_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Join each station's latest feed document to its latest weather and write the result as clean JSON.

    This is the snapshot for the second provider, which reports pollutants as index values rather than concentrations,
    so the two datasets are stored separately.
    """
    files = read_table(spark, data_dir, "raw_files")
    return snapshot.run_feed_snapshot(
        files, run_time, new_run_folder(spark, "feed-snapshot")
    )


def daily_history_from_raw_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each station's daily mean pollution and weather as clean JSON, using its latest history files.

    Air quality is hourly and weather is daily, so air quality is averaged by local date to match the grain. Days
    missing from either side are dropped.
    """
    files = read_table(spark, data_dir, "raw_files")
    return daily_history.run_daily_history(
        files, run_time, "historical", new_run_folder(spark, "history")
    )


# Raw zone maintenance


def filter_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw files to known sources, and add the source and timestamp parsed from each file name."""
    files = source_files(read_table(spark, data_dir, "raw_files")).drop("content")
    return raw_zone.with_source_and_stamp(files)


def scan_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata of each raw service document, including the actual grid point and time zone it covers."""
    return raw_zone.read_document_metadata(
        _read_files_for_parsing(spark, data_dir, "raw_files")
    )


def latest_file_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw file per station and source, which is the file the transforms would read.

    Files are ordered by the timestamp in their names. Modification times are ignored because they change when files
    are copied or touched.
    """
    return raw_zone.catalogue(read_table(spark, data_dir, "raw_files"))


def missing_or_stale_sources(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find stations that lack a required source or whose latest air quality or weather file is over a day old.

    Run this before a transform: after a failed extraction the latest file is stale and would be loaded again.
    """
    stations, files = read_tables(spark, data_dir, "stations", "raw_files")
    return raw_zone.find_source_problems(stations, files, run_time)


def raw_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw file against the structure and time format expected for its source.

    Files that are not `ok` are copied to quarantine with their content for manual review.
    """
    return raw_zone.validate_files(
        _read_files_for_parsing(spark, data_dir, "raw_files"),
        new_run_folder(spark, "validation"),
    )


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw files into bundles partitioned by source and day, and return the manifest.

    With one small file per fetch, listing soon costs more than reading. Each file can be restored exactly from its
    bundle, and the manifest is computed from the bundles, so it can be checked before any original is deleted.
    """
    return raw_zone.pack_files(
        read_table(spark, data_dir, "raw_files"), new_run_folder(spark, "bundles")
    )


def raw_zone_retention(
    spark: SparkSession, data_dir: str, run_time: datetime = RETENTION_TIME
) -> DataFrame:
    """Move raw files older than three days to cold storage in two daily runs, and return the file inventory.

    The runs operate on a stored copy of the raw zone. The latest file per station and source is retained regardless
    of age, because the transforms read it.
    """
    folder = new_run_folder(spark, "retention")
    live_location = f"{folder}/live"
    cold_location = f"{folder}/cold"
    retention.land_files(read_table(spark, data_dir, "raw_files"), live_location)
    for retention_time in (run_time - timedelta(days=1), run_time):
        retention.move_expired_files(
            spark, retention_time, timedelta(hours=72), live_location, cold_location
        )
    return retention.build_file_inventory(spark, live_location, cold_location)


# Typed tables and joins


def air_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one typed row per current air quality document.

    The service reports local time. `timestamp` is that time labelled as UTC, as in the snapshot table. `true_utc` is
    the actual UTC instant and should be used for comparisons across time zones.
    """
    return readings.write_air_table(
        read_table(spark, data_dir, "air_current"), new_run_folder(spark, "air")
    )


def weather_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current weather as a table with one typed row per station and UTC observation time.

    When an observation has multiple `polls`, the entire latest row is kept, since it may be a correction.
    """
    polls = read_table(spark, data_dir, "weather_current")
    return readings.write_weather_table(polls, new_run_folder(spark, "weather"))


def feed_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station feed as a table with one typed row per station and observation time.

    Nested readings are flattened and remain index values. Error responses and invalid timestamps are quarantined.
    """
    return readings.write_feed_table(
        read_table(spark, data_dir, "station_feed"), new_run_folder(spark, "feed")
    )


def feed_forecast_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the forecasts in the station feed into rows for querying and scoring.

    `lead_days` is the number of days from the poll's local date to the forecast date.
    """
    return feed.all_forecasts(read_table(spark, data_dir, "station_feed"))


def air_hourly_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode hourly air quality documents into one row per array position, keeping overlaps and repeated hours.

    Documents with mismatched array lengths are reported instead, because their values cannot be aligned to hours.
    """
    return readings.unnest_air_history(
        read_table(spark, data_dir, "air_history"), new_run_folder(spark, "air-hours")
    )


def weather_daily_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode daily weather documents into one row per array position, keeping overlaps and repeated dates.

    Documents with mismatched array lengths are reported instead, because their values cannot be aligned to dates.
    """
    documents = read_table(spark, data_dir, "weather_history")
    return readings.unnest_weather_history(
        documents, new_run_folder(spark, "weather-days")
    )


def history_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's days with air quality data, weather data or both.

    The daily table keeps only days with both, so these counts help diagnose an unexpectedly short history.
    """
    air, weather = read_tables(spark, data_dir, "air_history", "weather_history")
    return daily_history.count_days_by_station(air, weather)


def daily_history_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the daily air quality and weather table from all backfills and incremental fetches.

    A station's latest document may cover only a week, so all documents are used to preserve its full history. Each
    row references its two source documents.
    """
    air, weather = read_tables(spark, data_dir, "air_history", "weather_history")
    return daily_history.rebuild_daily_table(
        air, weather, new_run_folder(spark, "daily")
    )


def hourly_air_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched history and live polls into a single stored hourly air quality table.

    Polls arrive first, but history contains the revised values and takes precedence. Both rows are kept for the hour
    that repeats when daylight saving time ends, distinguished by `occurrence`.
    """
    documents, polls = read_tables(spark, data_dir, "air_history", "air_current")
    return readings.merge_hourly_air(documents, polls, new_run_folder(spark, "hourly"))


def hourly_history_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly air quality history converted to UTC, so stations can be compared across time zones.

    A document includes only the UTC offset at fetch time, which is wrong for hours on the other side of a daylight
    saving time transition. The conversion uses the time zone's rules instead.
    """
    return true_time.write_utc_hours(
        read_table(spark, data_dir, "air_history"), new_run_folder(spark, "utc")
    )


def nearest_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air quality document to its station's nearest weather reading in time, within six hours.

    The two feeds have different observation times, so an equi-join would rarely match. Ties go to the earlier
    reading. Documents with an invalid timestamp are excluded and reported.
    """
    air, weather = read_tables(spark, data_dir, "air_current", "weather_current")
    return weather_match.match_polls_to_weather(
        air, weather, new_run_folder(spark, "nearest")
    )


def sort_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots sorted by timestamp, so time range queries can skip unrelated files."""
    snapshots = weather_match.build_poll_snapshots(
        *read_tables(spark, data_dir, "air_current", "weather_current")
    )
    return publish.write_timeline(snapshots, new_run_folder(spark, "timeline"))


def weather_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each air quality document to the previous and next weather readings, and interpolate the temperature.

    When weather is polled only every few hours, linear interpolation is more accurate than using the nearest reading.
    Each reading must be within six hours.
    """
    air, weather = read_tables(spark, data_dir, "air_current", "weather_current")
    return weather_match.interpolate_temperature(air, weather)


# Warehouse loading


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending clean files into a new snapshot table and return it.

    Records are validated individually, so an invalid one is quarantined without blocking the rest of its file. Rows
    are not deduplicated; `file_id` and `record_no` trace each row to its source.
    """
    folder = new_run_folder(spark, "load")
    table = WarehouseTable.fresh(folder, "snapshots")
    load.append_snapshots(
        _read_files_for_parsing(spark, data_dir, "clean_files"), table, folder
    )
    return table.read(spark).drop("month")


def scan_ndjson_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending clean files as JSON Lines and read them back as a warehouse loader would."""
    return load.stage_as_json_lines(
        _read_files_for_parsing(spark, data_dir, "clean_files"),
        new_run_folder(spark, "lines"),
    )


def clean_schema_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the pending clean files with their inferred types.

    Use this to check for schema drift before a load: a field present in only a few files, or a measure inferred as
    `string`, means that a producer has changed.
    """
    return drift.detect_schema(_read_files_for_parsing(spark, data_dir, "clean_files"))


def warehouse_load_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending clean files into two new tables with schema evolution, and describe their columns.

    The strict load quarantines records with new fields; this load adds columns for them, so no values are lost.
    Station feed records go to a separate table because they use a different scale.
    """
    folder = new_run_folder(spark, "drift")
    tables = {shape: WarehouseTable.fresh(folder, shape) for shape in drift.SHAPES}
    drift.load_with_schema_evolution(
        _read_files_for_parsing(spark, data_dir, "clean_files"), tables, folder
    )
    return drift.describe_tables(spark, tables)


# Daily table maintenance and publishing


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the daily table, deduplicated to one row per station and day.

    Loads are append-only, so a reloaded day is double-counted in sums. The last appended row is kept, and `copies`
    holds the row count before deduplication.
    """
    loads = read_table(spark, data_dir, "daily_warehouse")
    return daily_table.compact_loads(loads, new_run_folder(spark, "compaction"))


def daily_increment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the days fetched by the daily runs into a stored copy of the daily table.

    This keeps the table current without another backfill or the duplicates that appending creates. `change` marks
    each day as `inserted`, `updated` or `kept`.
    """
    folder = new_run_folder(spark, "upsert")
    daily_table.seed_daily_table(read_station_days(spark, data_dir), folder)
    return daily_table.upsert_daily_replies(
        read_table(spark, data_dir, "api_replies"), folder
    )


def warehouse_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of the daily table, with a validity interval for each version.

    This makes figures published before a revision reproducible. Loads that change nothing do not create a new
    version.
    """
    versions = daily_table.build_daily_version_history(
        read_table(spark, data_dir, "daily_warehouse")
    )
    return write_output(versions, new_run_folder(spark, "versions"), "daily_versions")


def daily_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each station's daily history, as stored, for a quick check after a run."""
    return daily_table.preview_daily_table(
        read_table(spark, data_dir, "daily_warehouse")
    )


def clean_json_export(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the daily table as JSON Lines for tools without Parquet support, and read it back.

    Every record has all keys in the same order, with `null` for missing values. `record` is the line as written.
    """
    daily_records = read_station_days(spark, data_dir)
    return publish.export_json(
        daily_records, run_time, "daily", new_run_folder(spark, "export")
    )


def publish_monthly_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table partitioned by month, refresh the latest month, and return the manifest.

    Only the latest month still changes, so a daily refresh rewrites one partition and leaves the others readable.
    """
    destination = new_run_folder(spark, "publish")
    loads = read_table(spark, data_dir, "daily_warehouse")
    daily_records = station_days(loads)
    publish.publish_months(daily_records, destination)
    publish.publish_months(
        daily_records, destination, month=loads.agg(F.max("date")).first()[0]
    )
    return publish.read_manifest(spark, destination)
