"""Tests for extraction and end-to-end ETL runs. All API replies, valid or malformed, are synthetic."""

import json
import threading
import time
from collections import Counter
from datetime import date, datetime, timedelta
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from airshed.plans import etl
from airshed.plans.daily_history import run_daily_history
from airshed.plans.daily_table import upsert_daily_replies
from airshed.plans.extract import Extractor, archive_replies, plan_requests
from airshed.plans.queries import live_service_fetch
from airshed.sinks.archive import as_raw_files, read_archive
from airshed.sinks.warehouse import WarehouseTable
from airshed.sources import live
from airshed.sources.live import LiveServices
from airshed.sources.replies import RecordedReplies, classify_replies
from airshed.sources.services import (
    split_ranges_by_month,
    previous_day,
    with_date_range,
)
from tests.builders import read_output_lines, table, write_data_folder
from tests.compare import collect_rows, read_parquet_rows

RUN_TIME = datetime(2025, 4, 8, 6)
STAMP = "2025-04-08_06-00"
AIR = ' {"current_units": {"pm10": "μg/m³"},\n "current": {"time": "2025-04-08T08:00", "pm10": 14.8}} '
WEATHER = '{"current_weather": {"time": "2025-04-08T07:45", "temperature": 9}}'


def stations(spark, count):
    return table(
        spark,
        "stations",
        [{"latitude": float(n), "longitude": 2.35} for n in range(1, count + 1)],
    )


def reply(station_id, source, payload, status=200, day=RUN_TIME.date(), **overrides):
    request = {
        "station_id": station_id,
        "source": source,
        "start_date": day,
        "end_date": day,
    }
    return {**request, "status": status, "payload": payload, **overrides}


def make_replay_extractor(spark, folder, station_count, replies):
    return Extractor(
        stations(spark, station_count),
        RecordedReplies(table(spark, "api_replies", replies)),
        folder,
    )


def test_monthly_ranges_cover_every_day_once(spark):
    ranges_df = split_ranges_by_month(
        with_date_range(stations(spark, 1), date(2024, 1, 31), date(2024, 3, 1))
    )
    assert collect_rows(ranges_df, "start_date", "end_date") == [
        (date(2024, 1, 31), date(2024, 1, 31)),
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 3, 1)),
    ]


def test_etl_run_writes_archive_report_clean_file_and_table(spark, folder):
    replies = [
        reply(1, "air", "{}", 503),
        reply(1, "air", AIR),
        reply(1, "weather", WEATHER),
    ]
    replies += [
        reply(2, "air", None, None, error="Timed out"),
        reply(2, "weather", WEATHER),
    ]
    replies += [
        reply(3, "air", "{}"),
        reply(3, "weather", WEATHER),
        reply(4, "air", AIR),
        reply(4, "weather", "<p>"),
    ]
    target = WarehouseTable.fresh(folder, "snapshots")
    result = etl.run_etl(
        make_replay_extractor(spark, folder, 5, replies), RUN_TIME, target
    )

    assert result.outcomes == {"loaded": 1, "bad_time": 1, "fetch_failed": 3}
    assert not result.succeeded() and result.succeeded(tolerated_share=0.8)
    assert collect_rows(target.read(spark), "station_id", "pm10", "temperature") == [
        (1, 14.8, 9.0)
    ]
    assert collect_rows(
        read_archive(spark, folder).filter("station_id = 1"), "object_key", "payload"
    ) == [
        (f"raw/air/air_{STAMP}.json", AIR),
        (f"raw/weather/weather_{STAMP}.json", WEATHER),
    ]
    rejected_df = spark.read.parquet(f"{folder}/reports/rejected_current_{STAMP}")
    assert collect_rows(rejected_df, "station_id", "source", "outcome", "error") == [
        (2, "air", "http_error", "Timed out"),
        (2, "weather", "skipped", None),
        (4, "weather", "bad_json", None),
        (5, "air", "no_reply", None),
        (5, "weather", "skipped", None),
    ]
    (line,) = read_output_lines(f"{folder}/clean/merged_{STAMP}")
    assert json.loads(line)["timestamp"] == "2025-04-08T08:00:00.000Z"


def test_rerun_in_same_minute_overwrites_previous_run(spark, folder):
    replies = [
        reply(station_id, *response)
        for station_id in (1, 2)
        for response in (("air", AIR), ("weather", WEATHER))
    ]
    make_replay_extractor(spark, folder, 2, replies).current(
        RUN_TIME - timedelta(minutes=1)
    )
    make_replay_extractor(spark, folder, 2, replies).current(RUN_TIME)
    rerun_df = make_replay_extractor(spark, folder, 2, [reply(1, "air", "{}")]).current(
        RUN_TIME + timedelta(seconds=30)
    )
    assert collect_rows(
        rerun_df.filter("payload IS NOT NULL"), "station_id", "payload"
    ) == [(1, "{}")]
    assert collect_rows(
        read_archive(spark, folder, STAMP), "station_id", "source", "payload"
    ) == [(1, "air", "{}")]
    assert read_archive(spark, folder, "2025-04-08_05-59").count() == 4


def test_failed_fetch_does_not_load_stale_snapshot(spark, folder):
    target = WarehouseTable.fresh(folder, "snapshots")
    valid_replies = [reply(1, "air", AIR), reply(1, "weather", WEATHER)]
    assert etl.run_etl(
        make_replay_extractor(spark, folder, 1, valid_replies), RUN_TIME, target
    ).succeeded()
    result = etl.run_etl(
        make_replay_extractor(
            spark, folder, 1, [*valid_replies, reply(1, "air", "{}", 500)]
        ),
        RUN_TIME,
        target,
    )
    assert collect_rows(result.stations, "outcome", "pm10") == [("fetch_failed", None)]
    assert target.read(spark).count() == 1


def test_catch_up_completes_partial_append_from_archive(spark, folder):
    class InterruptedAppendTable(WarehouseTable):
        def append(self, df):
            super().append(df.filter("station_id = 1"))
            raise InterruptedError

    run_times = [RUN_TIME - timedelta(days=1), RUN_TIME]
    responses = (("air", AIR), ("weather", WEATHER))
    first_replies, second_replies = (
        [
            reply(n, *response, day=run_time.date())
            for n in (1, 2)
            for response in responses
        ]
        for run_time in run_times
    )
    target = WarehouseTable.fresh(folder, "snapshots")
    with pytest.raises(InterruptedError):
        etl.catch_up(
            make_replay_extractor(spark, folder, 2, first_replies),
            run_times,
            InterruptedAppendTable(target.name, target.location),
        )

    # The APIs no longer serve the first day's conditions, so they must come from the archive.
    extractor = make_replay_extractor(spark, folder, 2, second_replies)
    assert etl.catch_up(extractor, reversed(run_times), target) == [
        run_time.date() for run_time in run_times
    ]
    assert etl.catch_up(extractor, run_times, target) == []
    assert collect_rows(target.read(spark), "run_date", "station_id") == [
        (run_time.date(), n) for run_time in run_times for n in (1, 2)
    ]


def test_rearchiving_one_stamp_preserves_other_stamps(spark, folder):
    initial_replies = [
        reply(1, "air", AIR, captured_at=RUN_TIME),
        reply(1, "air", "{}", captured_at=RUN_TIME + timedelta(minutes=1)),
    ]
    archive_replies(
        table(
            spark,
            "api_replies",
            [*initial_replies, reply(1, "air", AIR, 429, error="Too many")],
        ),
        folder,
    )
    archive_df = archive_replies(
        table(spark, "api_replies", [reply(2, "air", WEATHER, captured_at=RUN_TIME)]),
        folder,
    )
    assert collect_rows(archive_df, "stamp", "station_id", "payload") == [
        (STAMP, 2, WEATHER),
        ("2025-04-08_06-01", 1, "{}"),
    ]
    assert read_parquet_rows(
        spark, f"{folder}/rejected_replies", "status", "error"
    ) == [(429, "Too many")]


def test_monthly_backfill_fetches_once_and_reloads_from_archive(
    spark, folder, tmp_path
):
    log_path = tmp_path / "requests.log"

    def fake_transport(url, timeout_seconds):
        with log_path.open("a") as log_file:
            log_file.write(f"{timeout_seconds} {url}\n")
        params = parse_qs(urlsplit(url).query)
        (day,) = params["start_date"]
        if "daily" in params:
            return 200, json.dumps(
                {"daily": {"time": [day], "temperature_2m_max": [7]}}
            )
        values = [10, "n/a", 20] + [30] * (params["latitude"] == ["2.0000"])
        return 200, json.dumps(
            {
                "hourly": {
                    "time": [f"{day}T0{hour}:00" for hour in range(3)],
                    "pm10": values,
                }
            }
        )

    target = WarehouseTable.fresh(folder, "daily")
    extractor = Extractor(
        stations(spark, 2), LiveServices(transport=fake_transport), folder
    )
    etl.run_backfill(
        extractor, RUN_TIME, date(2024, 1, 15), date(2024, 2, 10), target, monthly=True
    )
    etl.load_archived_history(spark, folder, STAMP, target)

    expected = [(1, date(2024, 1, 15), 15.0, 7.0)] * 2 + [
        (1, date(2024, 2, 1), 15.0, 7.0)
    ] * 2
    assert (
        collect_rows(target.read(spark), "station_id", "date", "pm10", "temp_max")
        == expected
    )
    sent_requests = log_path.read_text().splitlines()
    assert len(sent_requests) == len(set(sent_requests)) == 8 and all(
        line.startswith("60 https://") for line in sent_requests
    )
    failures_df = spark.read.parquet(f"{folder}/reports/backfill_failures_{STAMP}")
    assert collect_rows(failures_df) == [(2, "unequal_arrays_air")] * 2


def make_constant_transport(pm10):
    """Build a fake transport that returns the same PM10 value for every requested day."""

    def fake_transport(url, timeout_seconds):
        params = parse_qs(urlsplit(url).query)
        start, end = (
            date.fromisoformat(params[name][0]) for name in ("start_date", "end_date")
        )
        days = [str(start + timedelta(n)) for n in range((end - start).days + 1)]
        granularity, times = (
            ("daily", days)
            if "daily" in params
            else ("hourly", [f"{day}T12:00" for day in days])
        )
        return 200, json.dumps(
            {granularity: {"time": times, "pm10": [pm10] * len(days)}}
        )

    return fake_transport


def test_backfill_missing_days_fetches_only_gaps(spark, folder):
    for pm10, start, end in (
        (1, date(2025, 4, 2), date(2025, 4, 6)),
        (2, date(2025, 3, 31), None),
    ):
        # Use a new table name for the same files to simulate a second process with an in-memory catalog.
        target = WarehouseTable.fresh(folder, "daily")
        extractor = Extractor(
            stations(spark, 1),
            LiveServices(transport=make_constant_transport(pm10)),
            folder,
        )
        etl.backfill_missing_days(
            extractor, RUN_TIME + timedelta(minutes=pm10), start, end, target
        )
    assert [pm10 for _, pm10 in collect_rows(target.read(spark), "date", "pm10")] == [
        2,
        2,
        1,
        1,
        1,
        1,
        1,
        2,
    ]


def test_history_job_reads_all_months_of_latest_backfill(spark, folder):
    for pm10, monthly in ((1, False), (2, True)):
        extractor = Extractor(
            stations(spark, 1),
            LiveServices(transport=make_constant_transport(pm10)),
            folder,
        )
        extractor.history(
            RUN_TIME + timedelta(minutes=pm10),
            date(2025, 3, 29 + pm10),
            date(2025, 4, 1),
            monthly,
        )
    daily_df = run_daily_history(
        as_raw_files(read_archive(spark, folder)), RUN_TIME, "historical", folder
    )
    assert collect_rows(daily_df, "date", "pm10") == [
        (date(2025, 3, 31), 2.0),
        (date(2025, 4, 1), 2.0),
    ]


def test_upserts_live_replies_into_daily_table(spark, folder):
    replies_df = Extractor(
        stations(spark, 1), LiveServices(transport=make_constant_transport(7)), folder
    ).previous_day(RUN_TIME)
    assert collect_rows(upsert_daily_replies(replies_df, folder), "date", "pm10") == [
        (date(2025, 4, 7), 7.0)
    ]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        body = BytesIO(f"μg after {timeout} s".encode())
        if url.endswith("busy"):
            raise HTTPError(url, 429, "Too many requests", {}, body)
        return addinfourl(body, {}, url, 200)

    monkeypatch.setattr(live, "urlopen", fake_urlopen)
    assert live.http_get("https://air.example/idle", 30) == (200, "μg after 30 s")
    assert live.http_get("https://air.example/busy", 60) == (429, "μg after 60 s")


def test_live_failures_are_retried_and_recorded_as_rows(spark, tmp_path):
    calls = Counter()

    def fake_transport(url, timeout_seconds):
        calls[url] += 1
        station_id = round(float(parse_qs(urlsplit(url).query)["latitude"][0]))
        if station_id == 1:
            raise TimeoutError(f"after {timeout_seconds} s")
        return {2: 404, 3: 503, 4: 429 if calls[url] == 1 else 200}[
            station_id
        ], json.dumps({"call": calls[url]})

    station_rows = [{"latitude": float(n), "longitude": 0.0} for n in (1, 2, 3, 4)] + [
        {"latitude": None}
    ]
    fetch = LiveServices(transport=fake_transport, pause_seconds=0)
    replies_df = live_service_fetch(
        spark, write_data_folder(tmp_path, stations=station_rows), fetch=fetch
    )
    assert replies_df.count() == 8
    assert collect_rows(
        replies_df.filter("source = 'daily_air'"),
        "station_id",
        "verdict",
        "error",
        "payload",
    ) == [
        (1, "timeout", "TimeoutError: after 30 s", None),
        (2, "client_error", "HTTP 404", '{"call": 1}'),
        (3, "server_error", "HTTP 503", '{"call": 3}'),
        (4, "accepted", None, '{"call": 2}'),
    ]


def test_attempts_all_requests_but_limits_retries_for_unreachable_host(spark):
    calls = Counter()

    def failing_transport(url, timeout_seconds):
        calls[url] += 1
        raise ConnectionRefusedError(f"call {calls[url]}")

    requests_df = plan_requests(
        previous_day(stations(spark, 40), RUN_TIME.date()), ["daily_air"]
    )
    fetch = LiveServices(
        tasks=1,
        connections_per_task=1,
        pause_seconds=0,
        patience=3,
        transport=failing_transport,
    )
    assert Counter(
        collect_rows(classify_replies(fetch(requests_df)), "verdict", "error")
    ) == {
        ("connection_error", "ConnectionRefusedError: call 1"): 37,
        ("connection_error", "ConnectionRefusedError: call 3"): 3,
    }


@pytest.mark.parametrize("failing_calls", [range(1, 9), range(6, 41)])
def test_all_requests_succeed_despite_transient_outage(spark, failing_calls):
    calls = Counter()

    def flaky_transport(url, timeout_seconds):
        calls["all"] += 1
        if calls["all"] in failing_calls:
            raise ConnectionResetError
        return 200, "{}"

    requests_df = plan_requests(
        previous_day(stations(spark, 40), RUN_TIME.date()), ["daily_air"]
    )
    fetch = LiveServices(
        tasks=1,
        connections_per_task=1,
        pause_seconds=0,
        rest_seconds=0.2,
        transport=flaky_transport,
    )
    assert Counter(collect_rows(fetch(requests_df), "status")) == {(200,): 40}


def test_connections_per_task_are_bounded(spark, tmp_path):
    def fake_transport(url, timeout_seconds):
        (Path(tmp_path) / str(threading.get_native_id())).touch()
        time.sleep(0.01)
        return 200, "{}"

    requests_df = plan_requests(
        previous_day(stations(spark, 60), RUN_TIME.date()), ["daily_air"]
    )
    assert (
        len(
            collect_rows(
                LiveServices(tasks=2, connections_per_task=3, transport=fake_transport)(
                    requests_df
                )
            )
        )
        == 60
    )
    assert 1 < len(list(tmp_path.iterdir())) <= 6
