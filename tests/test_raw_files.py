"""Tests for jobs that read the raw zone. Valid and corrupt documents are synthetic, though some use sample readings."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from airshed.plans import retention
from airshed.plans.daily_history import run_daily_history
from airshed.plans.raw_zone import pack_files, restore_files, validate_files
from airshed.plans.snapshot import run_feed_snapshot, run_snapshot
from airshed.sinks.commits import AppendTable, KeyedTable
from airshed.sources.documents import newest_files
from airshed.sources.folders import read_station_folders
from airshed.sources.tables import read_table
from tests.builders import as_json, read_output_lines, table
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_parquet_rows,
)

RUN_TIME = datetime(2025, 11, 6, 10, 22)
STAMP = "2025-11-06_10-22"


def weather(time, offset=0):
    current = {
        "time": time,
        "temperature": 14.4,
        "windspeed": 2.9,
        "winddirection": 210,
        "weathercode": 3,
        "is_day": 1,
    }
    return {
        "utc_offset_seconds": offset,
        "current_weather_units": {"temperature": "°C"},
        "current_weather": current,
    }


def raw_files(spark, *files):
    rows = [
        {"station_id": station, "file_name": name, "content": as_json(content)}
        for station, name, content in files
    ]
    return table(spark, "raw_files", rows)


def test_snapshot_from_station_folders(spark, tmp_path, folder):
    values = {
        "pm10": 14.8,
        "pm2_5": 12,
        "carbon_monoxide": 335.0,
        "ozone": "n/a",
        "european_aqi": 21,
    }
    air = {
        "utc_offset_seconds": 3600,
        "current": {"time": "2025-11-06T10:00", **values},
    }
    files = {
        "7/raw/air/air_2025-11-06_09-12.json": as_json(air),
        "7/raw/air/air_2025-11-05_09-12.json": as_json(
            {"current": {"time": "2025-11-05T10:00"}}
        ),
        "7/raw/weather/weather_2025-11-06_09-12.json": as_json(
            weather("2025-11-06T10:00", 3600)
        ),
        "8/air_2025-11-05_09-12.json": as_json(air),
        "8/air_2025-11-06_09-12.json": as_json(air)[:-20],
        "8/weather_2025-11-06_09-12.json": as_json(weather("2025-11-06T10:00")),
        "9/read me.txt": "notes",
        "notes.txt": "outside every station's folder",
    }
    for name, content in files.items():
        path = tmp_path / "raw zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, "utf-8")

    run_snapshot(
        read_station_folders(spark, str(tmp_path / "raw zone")), RUN_TIME, folder
    )

    assert read_output_lines(f"{folder}/clean/merged_{STAMP}") == [
        '{"station_id":7,"timestamp":"2025-11-06T10:00:00.000Z","pm25":12.0,"pm10":14.8,"co":335.0,"no2":null,'
        '"o3":null,"so2":null,"aqi_eu":21,"temperature":14.4,"windspeed":2.9,"winddirection":210,"weathercode":3}'
    ]
    failures_df = spark.read.parquet(f"{folder}/reports/merged_failures_{STAMP}")
    assert collect_rows(failures_df) == [(8, "bad_json_air"), (9, "missing_air")]


def test_snapshots_map_all_document_fields_to_columns(spark, folder):
    air = {
        "time": "2025-11-06T10:00",
        "pm10": 14.8,
        "pm2_5": 12.0,
        "carbon_monoxide": 335.0,
    }
    air |= {
        "nitrogen_dioxide": 41.6,
        "ozone": 14.0,
        "sulphur_dioxide": 5.8,
        "european_aqi": 21,
    }
    iaqi = {
        "co": 0.1,
        "h": 60,
        "no2": 23.6,
        "o3": 19.3,
        "pm10": 24,
        "pm25": 29,
        "so2": 0.6,
    }
    feed = {
        "aqi": 29,
        "city": {"name": "Lyon"},
        "iaqi": {name: {"v": value} for name, value in iaqi.items()},
    }
    feed["time"] = {"iso": "2025-11-06T06:45:00+01:00", "v": 1}
    files_df = raw_files(
        spark,
        (1, "air_1.json", {"utc_offset_seconds": 3600, "current": air}),
        (1, "feed_1.json", {"status": "ok", "data": feed}),
        (1, "weather_1.json", weather("2025-11-06T10:00", 3600)),
    )
    expected_weather = (14.4, 2.9, 210, 3)
    assert collect_rows(run_snapshot(files_df, RUN_TIME, folder)) == [
        (
            1,
            datetime(2025, 11, 6, 10),
            12.0,
            14.8,
            335.0,
            41.6,
            14.0,
            5.8,
            21,
            *expected_weather,
        )
    ]
    assert collect_rows(run_feed_snapshot(files_df, RUN_TIME, folder)) == [
        (
            1,
            "Lyon",
            datetime(2025, 11, 6, 5, 45),
            29,
            29.0,
            24.0,
            23.6,
            19.3,
            0.6,
            0.1,
            *expected_weather,
        )
    ]


def test_reads_single_station_folder_and_strips_name_prefix(spark, tmp_path):
    for name in ("provider_air_1.json", "feed_1.json"):
        (tmp_path / name).write_text("{}")
    files_df = read_station_folders(
        spark, str(tmp_path), station_id=4, name_prefix="provider_"
    )
    assert collect_rows(files_df, "station_id", "file_name") == [
        (4, "air_1.json"),
        (4, "feed_1.json"),
    ]


def test_feed_snapshot_compares_timestamps_in_utc(spark, folder):
    time = {"iso": "2025-11-05T13:00:00+01:00"}
    data = {
        "aqi": 29,
        "city": {"name": "Lyon"},
        "iaqi": {"pm25": {"v": 29}},
        "time": time,
    }
    files = []
    for station, (status, offset) in enumerate([("ok", 3600), ("ok", 0), ("error", 0)]):
        files.append((station, "feed_1.json", {"status": status, "data": data}))
        files.append((station, "weather_1.json", weather("2025-11-05T19:00", offset)))
    snapshots_df = run_feed_snapshot(raw_files(spark, *files), RUN_TIME, folder)
    assert collect_rows(
        snapshots_df, "station_id", "city", "timestamp", "pm25", "temperature"
    ) == [
        (0, "Lyon", datetime(2025, 11, 5, 12), 29.0, 14.4),
        (1, "Lyon", datetime(2025, 11, 5, 12), 29.0, None),
    ]
    assert len(read_output_lines(f"{folder}/clean/feed_merged_{STAMP}")) == 2
    assert read_parquet_rows(
        spark, f"{folder}/reports/feed_merged_failures_{STAMP}"
    ) == [(2, "feed_error")]


def test_daily_history_reports_counts_and_failures(spark, folder):
    hours = [
        "2024-01-01T22:00",
        "2024-01-01T23:00",
        "2024-01-01T23:00",
        None,
        "2024-01-02T00:00",
        "2024-01-03T00:00",
    ]
    hourly_air = {"hourly": {"time": hours, "pm10": [10, None, 20, 99, None, 5]}}
    dates = ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-04"]
    daily_weather = {"daily": {"time": dates, "precipitation_sum": [1, 2, 3, 4]}}
    files = [
        (1, "history_air_1.json", hourly_air),
        (1, "history_weather_1.json", daily_weather),
        (2, "history_air_1.json", hourly_air),
    ]
    files += [
        (3, "history_air_1.json", daily_weather),
        (3, "history_weather_1.json", daily_weather),
    ]

    history_df = run_daily_history(
        raw_files(spark, *files), RUN_TIME, "historical", folder
    )

    assert collect_rows(history_df, "date", "pm10", "precipitation") == [
        (date(2024, 1, 1), 15.0, 1.0),
        (date(2024, 1, 2), None, 2.0),
        (date(2024, 1, 2), None, 3.0),
    ]
    written_dates = {
        json.loads(line)["date"]
        for line in read_output_lines(f"{folder}/clean/historical_{STAMP}")
    }
    assert written_dates == {"2024-01-01T00:00:00.000", "2024-01-02T00:00:00.000"}
    counts_df = spark.read.parquet(f"{folder}/reports/historical_counts_{STAMP}")
    assert collect_rows(counts_df, "weather_days", "air_days", "joined_days") == [
        (4, 3, 3)
    ]
    failures_df = spark.read.parquet(f"{folder}/reports/historical_failures_{STAMP}")
    assert collect_rows(failures_df) == [(2, "missing_weather"), (3, "no_times_air")]


def test_invalid_files_are_quarantined_with_content(spark, folder):
    ragged = {"daily": {"time": ["2024-01-01"], "precipitation_sum": []}}
    files = [
        (1, "weather_1.json", weather("2025-11-06T10:00")),
        (1, "history_weather_1.json", ragged),
        (1, "x", 3),
    ]
    assert collect_rows(
        validate_files(raw_files(spark, *files), folder), "verdict"
    ) == [("ok",), ("ragged",), ("stray",)]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert collect_rows(quarantine_df, "verdict", "content") == [
        ("ragged", as_json(ragged)),
        ("stray", "3"),
    ]


def test_pack_files_is_lossless_and_idempotent(
    spark, awkward_tables, awkward_data, folder
):
    name_pattern = re.compile(
        r"(air|weather|feed|history_air|history_weather)_(2025-0[34]-\d\d)_\d\d-\d\d\.json"
    )
    raw_rows = sorted(awkward_tables["raw_files"], key=lambda row: row["file_id"])
    packable_rows = [
        row for row in raw_rows if name_pattern.fullmatch(row["file_name"])
    ]
    latest_contents = {
        (row["station_id"], row["file_name"]): row["content"] for row in packable_rows
    }
    bundles = defaultdict(list)
    for (station, name), content in latest_contents.items():
        source, day = name_pattern.fullmatch(name).groups()
        bundles[source, date.fromisoformat(day)].append(
            (station, len((content or "").encode()))
        )
    expected = [
        (*key, len(files), len(dict(files)), sum(size for _, size in files))
        for key, files in bundles.items()
    ]

    for _ in range(2):
        manifest_df = pack_files(read_table(spark, awkward_data, "raw_files"), folder)
        assert_same_rows(collect_rows(manifest_df.drop("location")), expected)
    restored_df = spark.read.parquet(
        *(location for (location,) in collect_rows(manifest_df, "location"))
    )
    originals = [(*key, text) for key, text in latest_contents.items()]
    assert_same_rows(
        collect_rows(restored_df, "station_id", "file_name", "content"), originals
    )
    unpacked_ids = {
        (row["file_id"],)
        for row in raw_rows
        if not name_pattern.fullmatch(row["file_name"])
    }
    assert (
        set(read_parquet_rows(spark, f"{folder}/unpacked", "file_id")) == unpacked_ids
    )


def test_empty_newest_file_fails_station_without_reading_older_files(
    spark, tmp_path, folder
):
    station_dir = tmp_path / "raw" / "7"
    station_dir.mkdir(parents=True)
    for source in ("air", "feed", "history_air", "weather", "history_weather"):
        (station_dir / f"{source}_1.json").write_text("{}")
        (station_dir / f"{source}_2.json").write_text(
            "{}" if "weather" in source else ""
        )
    files_df = read_station_folders(spark, str(station_dir.parent))
    for older_file in station_dir.glob("*_1.json"):
        older_file.unlink()

    run_snapshot(files_df, RUN_TIME, folder)
    run_feed_snapshot(files_df, RUN_TIME, folder)
    run_daily_history(files_df, RUN_TIME, "historical", folder)
    for dataset, source in {
        "merged": "air",
        "feed_merged": "feed",
        "historical": "air",
    }.items():
        assert read_parquet_rows(
            spark, f"{folder}/reports/{dataset}_failures_{STAMP}"
        ) == [(7, f"bad_json_{source}")]


def test_newest_files_pushes_down_name_filter_and_uses_broadcast_join(
    spark, test_data, settings
):
    settings(maxMetadataStringLength="10000")
    plan = get_physical_plan(
        newest_files(
            read_table(spark, str(test_data / "sf0.001"), "raw_files"),
            ["air", "weather"],
        )
    )
    assert (
        "In(file_name" in plan
        and "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
    )


def test_newest_files_handles_special_characters_in_names(spark):
    names = [
        "air_it's.json",
        "air_\\n.json",
        "air_${env:HOME}.json",
        "air_Zürich 東京.json",
    ]
    files_df = raw_files(
        spark,
        *((station, name, {}) for station, name in enumerate(names)),
        (9, "notes.txt", {}),
    )
    newest_df = newest_files(files_df, ["air"]).select("station_id", "air.file_name")
    assert collect_rows(newest_df) == [*enumerate(names), (9, None)]
    assert {
        feed for (feed,) in collect_rows(newest_files(files_df, ["feed"]), "feed")
    } == {None}


def test_json_validation_rejects_trailing_text_and_accepts_duplicate_keys(
    spark, folder
):
    contents = [
        '{"a":1},{"b":2}] junk',
        '{"daily": {"time": ["2024-01-01"], "x": {"a": 1, "a": 2}}}',
    ]
    files_df = table(
        spark,
        "raw_files",
        [{"file_name": "history_weather_1.json", "content": text} for text in contents],
    )
    assert collect_rows(validate_files(files_df, folder), "file_id", "verdict") == [
        (1, "bad_json"),
        (2, "ok"),
    ]


def test_pack_files_merges_late_files_into_existing_day(spark, folder):
    def pack(*writes):
        rows = [
            {
                "file_id": n,
                "file_name": f"air_2025-04-01_0{hour}-00.json",
                "content": str(n),
            }
            for n, hour in writes
        ]
        return collect_rows(
            pack_files(table(spark, "raw_files", rows), folder), "files"
        )

    assert pack((1, 1), (2, 2), (3, 3)) == [(3,)]
    assert pack((4, 4), (5, 1)) == [(4,)]
    assert collect_rows(restore_files(spark, folder), "content") == [
        ("2",),
        ("3",),
        ("4",),
        ("5",),
    ]


def test_retention_removes_live_file_only_after_verifying_cold_copy(
    spark, folder, monkeypatch
):
    zones = f"{folder}/live", f"{folder}/cold"
    timestamps = ("2025-11-03_10-21", "2025-11-03_10-22", "2025-11-04_00-00")
    files = [(1, f"air_{ts}.json", ts) for ts in timestamps] + [
        (1, "feed_2020-01-01_00-00.json", "its only one")
    ]
    retention.land_files(raw_files(spark, *files), zones[0])

    def run_retention_and_get_zones():
        retention.move_expired_files(spark, RUN_TIME, timedelta(hours=72), *zones)
        return [
            zone
            for _, zone in collect_rows(
                retention.build_file_inventory(spark, *zones), "file_id", "zone"
            )
        ]

    with monkeypatch.context() as noop_commit_patch:
        noop_commit_patch.setattr(AppendTable, "commit", lambda *args: None)
        assert run_retention_and_get_zones() == ["live"] * 4
    with monkeypatch.context() as failing_commit_patch, pytest.raises(
        ZeroDivisionError
    ):
        failing_commit_patch.setattr(
            KeyedTable, "commit", lambda *args, **kwargs: 1 / 0
        )
        run_retention_and_get_zones()
    assert run_retention_and_get_zones() == ["cold", "live", "live", "live"]
    assert collect_rows(
        retention.cold_zone_table(spark, zones[1]).read(), "content", "moved_at"
    ) == [(as_json(timestamps[0]), RUN_TIME)]
