"""Command-line interface. See `python -m airshed --help`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.catalogue import STREAMS, all_queries
from airshed.models import forecast
from airshed.plans import (
    daily_history,
    daily_table,
    drift,
    etl,
    load,
    publish,
    raw_zone,
    snapshot,
)
from airshed.plans.extract import Extractor
from airshed.session import build_session
from airshed.sinks.archive import as_raw_files, read_archive
from airshed.sinks.warehouse import WarehouseTable
from airshed.sources.daily import read_station_days
from airshed.sources.folders import read_station_folders
from airshed.sources.live import LiveServices
from airshed.sources.replies import RecordedReplies
from airshed.sources.services import BACKFILL_START, DEFAULT_ENDPOINTS, Endpoints
from airshed.sources.tables import read_table
from airshed.streaming.ingest import IncrementalEtl
from airshed.streaming.job import COMPACTION_INTERVAL

_PREVIEW_ROWS = 5


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries(options.name)
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    return options.run(SparkSession.getActiveSession() or build_session(), options) or 0


# Commands


def _list_queries(name: str | None) -> None:
    if name:
        print(inspect.getdoc(all_queries()[name]))
        return
    for query_name, query in all_queries().items():
        print(f"{query_name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query over a data folder, and show or save its result."""
    query = all_queries()[options.name]
    if options.run_time:
        if "run_time" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} does not depend on a run time.")
        query = partial(query, run_time=options.run_time)
    _show_or_save(query(spark, options.data), options)


def _run_extract(spark: SparkSession, options: Namespace) -> int:
    """Fetch and archive current conditions, the previous day, or the history."""
    extractor = _build_extractor(spark, options)
    if options.what == "current":
        requests = extractor.current(options.run_time)
    elif options.what == "daily":
        requests = extractor.previous_day(options.run_time)
    else:
        requests = extractor.history(
            options.run_time, options.start, options.end, options.monthly
        )
    return _exit_status(etl.count_outcomes(requests), "archived", options.tolerate)


def _run_snapshot(spark: SparkSession, options: Namespace) -> int:
    """Merge each station's latest raw air or feed file with its latest weather."""
    job = snapshot.run_feed_snapshot if options.feed else snapshot.run_snapshot
    return _preview_dataset(
        job(_read_raw_files(spark, options), options.run_time, options.out), options.out
    )


def _run_history(spark: SparkSession, options: Namespace) -> int:
    """Build the clean daily dataset from each station's latest raw history files."""
    files = _read_raw_files(spark, options)
    return _preview_dataset(
        daily_history.run_daily_history(
            files, options.run_time, options.dataset, options.out
        ),
        options.out,
    )


def _run_etl(spark: SparkSession, options: Namespace) -> int:
    """Execute one scheduled run: fetch, archive, merge and append to the snapshot table."""
    run = etl.run_etl(
        _build_extractor(spark, options), options.run_time, _get_table(options)
    )
    return _exit_status(run.outcomes, "loaded", options.tolerate)


def _run_catch_up(spark: SparkSession, options: Namespace) -> None:
    """Execute any recent daily runs that have not completed."""
    run_times = [
        options.run_time - timedelta(days=days_ago) for days_ago in range(options.days)
    ]
    etl.catch_up(_build_extractor(spark, options), run_times, _get_table(options))


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Fetch and archive historical data, and append it to the daily table."""
    job = (
        etl.backfill_missing_days
        if options.only_missing
        else partial(etl.run_backfill, monthly=options.monthly)
    )
    job(
        _build_extractor(spark, options),
        options.run_time,
        options.start,
        options.end,
        _get_table(options),
    )


def _run_daily_upsert(spark: SparkSession, options: Namespace) -> int:
    """Fetch and archive the previous day, and upsert it into the table `daily` in the output folder."""
    requests = _build_extractor(spark, options).previous_day(options.run_time)
    daily_table.upsert_daily_replies(
        requests.filter("outcome = 'archived'"), options.out
    )
    return _exit_status(etl.count_outcomes(requests), "archived", options.tolerate)


def _run_append(spark: SparkSession, options: Namespace) -> None:
    """Append a clean JSON Lines dataset to a table, creating the table with the inferred schema if needed."""
    load.append_json_lines(spark, options.dataset, _get_table(options))


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Validate the records in the stations' clean files and append them to the snapshot table."""
    files = _read_files(spark, options, "clean_files")
    if options.feed_table:
        tables = {
            "snapshot": _get_table(options),
            "feed": WarehouseTable(options.feed_table, options.feed_location),
        }
        drift.load_with_schema_evolution(files, tables, options.out)
    else:
        load.append_snapshots(files, _get_table(options), options.out)


def _run_pack(spark: SparkSession, options: Namespace) -> None:
    """Pack raw files into bundles per source and day."""
    raw_zone.pack_files(_read_files(spark, options, "raw_files"), options.out).orderBy(
        "day", ascending=False
    ).show()


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the daily table by month, or republish one month."""
    publish.publish_months(
        read_station_days(spark, options.data),
        options.out,
        options.format,
        options.month,
    )
    publish.read_manifest(spark, options.out, options.format).orderBy(
        "month", ascending=False
    ).show()


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train and save the next-day models, and show their errors on the holdout set."""
    forecast.train_forecast_models(
        read_station_days(spark, options.data, forecast.FEATURE_COLUMNS),
        options.before,
        options.out,
    ).show()


def _run_forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast every station's next day with saved models."""
    station_days = read_station_days(spark, options.data, forecast.FEATURE_COLUMNS)
    _show_or_save(
        forecast.forecast_next_day(station_days, options.date, options.models), options
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job until it has caught up, or continuously, resuming from its last checkpoint."""
    if options.table and STREAMS[options.name] is not IncrementalEtl:
        raise SystemExit(
            f"{options.name} keeps its tables in its folder, and takes no --table."
        )
    job = STREAMS[options.name](
        spark, options.out, **({"table": options.table} if options.table else {})
    )
    if not options.files:
        streams = job.streams_from(options.data)
    elif job.inputs in (("raw_files",), ("clean_files",)):
        streams = [_read_station_folders(spark, options, streaming=True)]
    else:
        raise SystemExit(
            f"{options.name} reads the tables {', '.join(job.inputs)}: give --data instead of --files."
        )
    job.start(streams, options.every, options.compact_every).awaitTermination()


def _build_extractor(spark: SparkSession, options: Namespace) -> Extractor:
    if options.replay:
        fetcher = RecordedReplies(read_table(spark, options.data, "api_replies"))
    else:
        fetcher = LiveServices(options.fetch_tasks, options.connections)
    endpoints = Endpoints(options.air_url, options.archive_url, options.forecast_url)
    return Extractor(
        read_table(spark, options.data, "stations"), fetcher, options.out, endpoints
    )


def _read_station_folders(
    spark: SparkSession, options: Namespace, streaming: bool = False
) -> DataFrame:
    return read_station_folders(
        spark,
        options.files,
        station_id=options.station,
        name_prefix=options.prefix,
        streaming=streaming,
    )


def _read_files(spark: SparkSession, options: Namespace, table_name: str) -> DataFrame:
    return (
        _read_station_folders(spark, options)
        if options.files
        else read_table(spark, options.data, table_name)
    )


def _read_raw_files(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.archive:
        return as_raw_files(read_archive(spark, options.archive))
    return _read_files(spark, options, "raw_files")


def _get_table(options: Namespace) -> WarehouseTable:
    return WarehouseTable(options.table, options.location)


def _show_or_save(result: DataFrame, options: Namespace) -> None:
    if options.out:
        result.write.save(options.out, options.format, header=True)
    else:
        result.show(options.rows)


def _preview_dataset(dataset: DataFrame, output_dir: str) -> int:
    if dataset.isEmpty():
        print(
            f"Failed: no station has usable files. The reasons are in {output_dir}/reports."
        )
        return 1
    dataset.show(_PREVIEW_ROWS)
    return 0


def _exit_status(
    outcome_counts: dict[str, int], success_outcome: str, max_failure_rate: float
) -> int:
    succeeded = etl.is_within_failure_threshold(
        outcome_counts, success_outcome, max_failure_rate
    )
    summary = ", ".join(
        f"{count} {outcome}" for outcome, count in sorted(outcome_counts.items())
    )
    print("Succeeded:" if succeeded else "Failed:", summary)
    return 0 if succeeded else 1


# Options


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")


def _add_file_options(parser: ArgumentParser, or_archive: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument(
        "--files", help="folder with one subfolder of JSON files per station id"
    )
    if or_archive:
        source_group.add_argument(
            "--archive", help="output folder of earlier extractions"
        )
    parser.add_argument(
        "--station",
        type=int,
        help="with --files: the folder holds just this station's files",
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="with --files: text that precedes the source in file names",
    )


def _add_raw_file_options(parser: ArgumentParser) -> None:
    _add_file_options(parser, or_archive=True)


def _add_out_option(parser: ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="folder for the job's outputs")


def _add_run_options(parser: ArgumentParser) -> None:
    _add_out_option(parser)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC; default: now",
    )


def _add_fetch_options(parser: ArgumentParser) -> None:
    _add_data_option(parser)
    _add_run_options(parser)
    parser.add_argument(
        "--replay",
        action="store_true",
        help="answer from api_replies instead of the network",
    )
    parser.add_argument(
        "--fetch-tasks",
        type=int,
        default=LiveServices.tasks,
        help="tasks that send requests",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=LiveServices.connections_per_task,
        help="per such task",
    )
    for service, base_url in asdict(DEFAULT_ENDPOINTS).items():
        parser.add_argument(
            f"--{service}-url",
            default=base_url,
            help=f"base address of the {service} service",
        )


def _add_tolerance_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tolerate",
        type=float,
        default=0.0,
        help="share of failures that still exits with 0",
    )


def _add_range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=BACKFILL_START,
        help="first day of the history",
    )
    parser.add_argument(
        "--end",
        type=date.fromisoformat,
        help="last day of the history; default: the run date",
    )
    parser.add_argument(
        "--monthly", action="store_true", help="request the history one month at a time"
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="name of the table in the catalog"
    )
    parser.add_argument(
        "--location", help="folder of the table's files; default: a managed table"
    )


def _add_format_option(parser: ArgumentParser) -> None:
    parser.add_argument("--format", default="parquet", help="parquet, orc, json or csv")


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--out", help="new folder for the result; default: show it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    _add_format_option(parser)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airshed",
        description="Air-quality and weather ETL and analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[..., int | None],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    list_parser = subparsers.add_parser(
        "list", help="List the queries, or describe one."
    )
    list_parser.add_argument("name", nargs="?", choices=all_queries(), metavar="name")

    query_parser = add_command(
        "query", _run_query, _add_data_option, _add_result_options
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC; default: that of the recorded replies",
    )

    extract_parser = add_command(
        "extract",
        _run_extract,
        _add_fetch_options,
        _add_range_options,
        _add_tolerance_option,
    )
    extract_parser.add_argument("what", choices=["current", "daily", "history"])

    snapshot_parser = add_command(
        "snapshot", _run_snapshot, _add_raw_file_options, _add_run_options
    )
    snapshot_parser.add_argument(
        "--feed", action="store_true", help="take air quality from the station feed"
    )

    history_parser = add_command(
        "history", _run_history, _add_raw_file_options, _add_run_options
    )
    history_parser.add_argument(
        "--dataset", default="historical", help="name of the clean dataset"
    )

    add_command(
        "etl", _run_etl, _add_fetch_options, _add_table_options, _add_tolerance_option
    )

    catch_up_parser = add_command(
        "catch-up", _run_catch_up, _add_fetch_options, _add_table_options
    )
    catch_up_parser.add_argument(
        "--days",
        type=int,
        default=1,
        help="runs to look at, counting back from the run time",
    )

    backfill_parser = add_command(
        "backfill",
        _run_backfill,
        _add_fetch_options,
        _add_range_options,
        _add_table_options,
    )
    backfill_parser.add_argument(
        "--only-missing",
        action="store_true",
        help="fetch just the days that the table lacks",
    )

    add_command(
        "update-days", _run_daily_upsert, _add_fetch_options, _add_tolerance_option
    )

    append_parser = add_command("append", _run_append, _add_table_options)
    append_parser.add_argument("dataset", help="file or folder of JSON lines")

    load_parser = add_command(
        "load", _run_load, _add_file_options, _add_out_option, _add_table_options
    )
    load_parser.add_argument(
        "--feed-table",
        help="accept new fields, and load records with a city into this table",
    )
    load_parser.add_argument("--feed-location", help="folder of that table's files")

    add_command("pack", _run_pack, _add_file_options, _add_out_option)

    publish_parser = add_command(
        "publish", _run_publish, _add_data_option, _add_out_option, _add_format_option
    )
    publish_parser.add_argument(
        "--month",
        type=date.fromisoformat,
        help="any date of the one month to republish",
    )

    train_parser = add_command("train", _run_train, _add_data_option, _add_out_option)
    train_parser.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first day to hold back",
    )

    forecast_parser = add_command(
        "forecast", _run_forecast, _add_data_option, _add_result_options
    )
    forecast_parser.add_argument(
        "--models", required=True, help="output folder of the command train"
    )
    forecast_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="the last day that is known",
    )

    stream_parser = add_command(
        "stream", _run_stream, _add_file_options, _add_out_option
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--compact-every",
        type=int,
        default=COMPACTION_INTERVAL,
        help="batches per compaction; 0: never",
    )
    stream_parser.add_argument(
        "--table", help="for incremental-etl: name of the snapshot table in the catalog"
    )
    return parser
