"""Streams must end with the same tables whatever the arrival order, the batch boundaries and the stops.

The polls and documents, sound or corrupted, are made up for the tests.
"""

import os
import time
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airshed.sinks.commits import AppendTable
from airshed.sources.folders import read_station_folders
from airshed.sources.tables import stream_table
from airshed.streaming import alerts, expected_sql, outages
from airshed.streaming.alerts import PollutionAlerts
from airshed.streaming.conditions import (
    DailyAirWeather,
    LatestConditions,
    RollingParticulates,
)
from airshed.streaming.ingest import (
    AirIngest,
    HistoryUpsert,
    IncrementalEtl,
    SnapshotUpsert,
)
from airshed.streaming.outages import StationOutages
from tests.builders import arrow_table, as_json, at
from tests.compare import to_arrow_table, assert_matches_sql, collect_rows
from tests.overlap import start_cases

EXPECTED_SQL_BY_JOB = {
    AirIngest: expected_sql.STREAM_AIR_INGEST_SQL,
    IncrementalEtl: expected_sql.STREAM_INCREMENTAL_ETL_SQL,
    SnapshotUpsert: expected_sql.STREAM_SNAPSHOT_UPSERT_SQL,
    HistoryUpsert: expected_sql.STREAM_HISTORY_UPSERT_SQL,
    LatestConditions: expected_sql.STREAM_LATEST_CONDITIONS_SQL,
    DailyAirWeather: expected_sql.STREAM_DAILY_AIR_WEATHER_SQL,
    RollingParticulates: expected_sql.STREAM_ROLLING_PARTICULATES_SQL,
    PollutionAlerts: expected_sql.STREAM_POLLUTION_ALERTS_SQL,
    StationOutages: expected_sql.STREAM_STATION_OUTAGES_SQL,
}


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def write_inbox_file(inbox, name, rows, days_old=0):
    landing = Path(inbox, f"{name}.parquet")
    landing.mkdir(parents=True, exist_ok=True)
    path = landing / f"part-{len(list(landing.iterdir()))}.parquet"
    pq.write_table(arrow_table(name, rows), path)
    backdate(path, days_old)


def backdate(path, days):
    os.utime(path, (0, time.time() - days * 86_400))


def air_poll(doc_id, hour, index):
    current = {"time": f"{at(hour):%Y-%m-%dT%H:%M}", "european_aqi": index}
    return {"doc_id": doc_id, "utc_offset_seconds": 0, "current": current}


@pytest.fixture(scope="module")
def table_after_a_troubled_run(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run(job):
        class StopsBeforeItsCheckpoint(job):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                raise InterruptedError("stopped on purpose")

        inbox, folder = (str(root / job.__name__ / name) for name in ("inbox", "out"))
        shuffled = {
            name: Random(2).sample(awkward_tables[name], len(awkward_tables[name]))
            for name in job.inputs
        }

        def deliver_share(start, end, days_old=0):
            for name, rows in shuffled.items():
                write_inbox_file(
                    inbox,
                    name,
                    rows[int(start * len(rows)) : int(end * len(rows))],
                    days_old,
                )

        deliver_share(0, 0.5)
        job(spark, folder).catch_up(inbox)
        deliver_share(0.5, 0.99)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            StopsBeforeItsCheckpoint(spark, folder).catch_up(inbox)
        # The last delivery is small, so that it touches only a part of each table, and its files are old.
        deliver_share(0.99, 1, days_old=8)
        return to_arrow_table(job(spark, folder).catch_up(inbox))

    yield from start_cases(request, run)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_shuffled_arrival_with_a_repeated_batch(
    table_after_a_troubled_run, awkward_data, job
):
    assert_matches_sql(
        table_after_a_troubled_run(job=job), awkward_data, EXPECTED_SQL_BY_JOB[job]
    )


def test_a_stop_between_two_tables_of_one_batch(spark, inbox, folder, monkeypatch):
    write_inbox_file(inbox, "air_current", [air_poll(1, 0, 70)])
    PollutionAlerts(spark, folder).catch_up(inbox)
    write_inbox_file(inbox, "air_current", [air_poll(2, 1, 10)])
    stopping = PollutionAlerts(spark, folder)
    monkeypatch.setattr(stopping.alerts, "replace", lambda *arguments: 1 / 0)
    with pytest.raises(StreamingQueryException):
        stopping.catch_up(inbox)
    assert collect_rows(PollutionAlerts(spark, folder).catch_up(inbox)) == [
        (1, at(0), at(1), 1, 70)
    ]


def test_alerts_stay_open_move_and_are_withdrawn(spark, inbox, folder):
    def after(*polls):
        write_inbox_file(inbox, "air_current", [air_poll(*poll) for poll in polls])
        job = PollutionAlerts(spark, folder)
        job.compact()
        return [row[1:] for row in collect_rows(job.catch_up(inbox))]

    assert after((1, 0, 60), (2, 1, 61)) == [(at(1), None, 1, 61)]
    assert after((3, 900, 41), (4, 2000, 40)) == [(at(1), at(2000), 2, 61)]
    assert after((5, -5, 95)) == [(at(-5), at(2000), 4, 95)]
    assert after() == [(at(-5), at(2000), 4, 95)]
    assert after((6, -5, None), (7, 1, 20)) == []


def test_a_silent_station_is_reported_and_a_late_row_cancels_the_outage(
    spark, inbox, folder
):
    def after(*beats):
        write_inbox_file(
            inbox,
            "air_current",
            [{"station_id": station, "captured_at": seen} for station, seen in beats],
        )
        return [
            row[1:]
            for row in collect_rows(StationOutages(spark, folder).catch_up(inbox))
        ]

    write_inbox_file(inbox, "weather_current", [])
    assert after((1, at(0)), (2, at(12))) == []
    assert after((2, at(12) + timedelta(microseconds=1))) == [(1, at(0), None, 43_200)]
    assert after((1, at(20))) == [(1, at(0), at(20), 72_000)]
    assert after((1, at(10))) == []


def test_a_restart_without_new_files_adds_nothing(spark, inbox, folder):
    for _ in range(2):
        write_inbox_file(inbox, "air_current", [air_poll(1, 0, 10)])
    for _ in range(2):
        assert AirIngest(spark, folder).catch_up(inbox, files_per_batch=1).count() == 1
    assert AppendTable(
        spark, f"{folder}/readings", "doc_id bigint"
    ).commit_numbers() == [0, 1]


def test_clocks_at_the_ends_of_the_calendar_do_not_stop_a_stream(spark, inbox, folder):
    write_inbox_file(
        inbox, "air_current", [air_poll(hour, hour, 10) for hour in range(18)]
    )
    ends = {"0001-01-01T00:00": 3600, "9999-12-31T23:59": -3600}
    polls = [
        {"doc_id": offset, "utc_offset_seconds": offset, "current": {"time": end}}
        for end, offset in ends.items()
    ]
    write_inbox_file(inbox, "air_current", polls)
    job = RollingParticulates(spark, folder)
    assert job.catch_up(inbox, files_per_batch=1).count() == 7
    assert job.readings.read().count() == 20


def test_a_running_stream_compacts_its_tables(spark, inbox, folder):
    for number in range(3):
        write_inbox_file(inbox, "air_current", [air_poll(number, -1, 10)])
    job = AirIngest(spark, folder)
    job.start(
        job.streams_from(inbox, files_per_batch=1), compact_every=3
    ).awaitTermination()
    assert len(job.readings.superseded_folders()) == 2
    assert collect_rows(job.result(), "doc_id") == [(0,), (1,), (2,)]


def test_weather_that_lands_later_in_a_folder_completes_a_snapshot(
    spark, inbox, folder
):
    def after(name, document, days_old=0):
        Path(inbox, "7").mkdir(parents=True, exist_ok=True)
        Path(inbox, "7", name).write_text(as_json(document))
        backdate(Path(inbox, "7", name), days_old)
        job = IncrementalEtl(spark, folder, table="streamed_snapshots")
        job.start(
            [read_station_folders(spark, inbox, streaming=True)]
        ).awaitTermination()
        stored = collect_rows(
            spark.table("streamed_snapshots"), "station_id", "pm10", "temperature"
        )
        assert spark.read.parquet(f"{folder}/warehouse").count() == len(stored)
        return stored, collect_rows(job.quarantine.read(), "problem")

    assert after(
        "air_1.json", {"current": {"time": "2025-03-31T23:00", "pm10": 5}}
    ) == ([(7, 5.0, None)], [])
    weather = {"current_weather": {"time": "2025-04-01T05:00", "temperature": 9}}
    assert after("weather_1.json", weather) == ([(7, 5.0, 9.0)], [])
    assert after("weather_2.json", {}) == ([(7, 5.0, 9.0)], [("bad_time",)])
    later = {"current": {"time": "2025-06-01T00:00", "pm10": 6}}
    assert after("air_2.json", later, days_old=8)[0] == [(7, 5.0, 9.0), (7, 6.0, None)]


@pytest.mark.parametrize(
    ("job", "module", "step"),
    [(PollutionAlerts, alerts, "alerts_of"), (StationOutages, outages, "_merge_spans")],
)
def test_a_batch_works_out_only_its_own_stations_again(
    spark, inbox, folder, monkeypatch, job, module, step
):
    seen, real = [], getattr(module, step)
    monkeypatch.setattr(
        module,
        step,
        lambda rows: seen.append(set(collect_rows(rows, "station_id"))) or real(rows),
    )
    write_inbox_file(inbox, "weather_current", [])
    write_inbox_file(
        inbox,
        "air_current",
        [air_poll(station, 0, 70) | {"station_id": station} for station in (1, 2, 3)],
    )
    job(spark, folder).catch_up(inbox)
    write_inbox_file(inbox, "air_current", [air_poll(4, 1, 10) | {"station_id": 2}])
    job(spark, folder).catch_up(inbox)
    assert seen == [{(1,), (2,), (3,)}, {(2,)}]
