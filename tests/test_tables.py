"""Tests for typed tables, the daily table and publishing. All rows, valid or malformed, are synthetic test data."""

import json
import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airshed.plans import daily_table, publish, queries, readings
from airshed.plans.daily_history import rebuild_daily_table
from airshed.plans.expected_sql import (
    HOURLY_AIR_MERGE_SQL,
    WAREHOUSE_VERSION_HISTORY_SQL,
)
from airshed.plans.weather_match import find_polls_with_invalid_times
from airshed.schemas import DAILY_MEASURES
from airshed.sources.daily import read_station_days, station_days
from airshed.sources.expected_sql import DAILY_VIEWS
from airshed.sources.tables import read_table, read_tables
from tests.builders import table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
    read_parquet_rows,
)

DAY = date(2025, 4, 5)


def test_rejected_polls_are_quarantined_with_reason(spark, folder):
    base_poll = {"current_weather": {"time": "2025-03-01T10:00"}}
    weather_df = table(
        spark,
        "weather_current",
        [{**base_poll, "utc_offset_seconds": 0}, base_poll, {"utc_offset_seconds": 0}],
    )
    assert readings.write_weather_table(weather_df, f"{folder}/weather").count() == 1
    quarantined = read_parquet_rows(
        spark, f"{folder}/weather/quarantine", "doc_id", "reason"
    )
    assert quarantined == [(2, "bad_offset"), (3, "bad_time")]
    air_df = table(spark, "air_current", [{"current": {"time": "soon"}}])
    assert collect_rows(find_polls_with_invalid_times(air_df, weather_df)) == [
        ("air", 1, 1, "soon"),
        ("weather", 3, 1, None),
    ]

    feed_df = table(
        spark,
        "station_feed",
        [{"status": "error"}, {"status": "ok", "data": {"time": {"iso": "n/a"}}}],
    )
    assert readings.write_feed_table(feed_df, f"{folder}/feed").count() == 0
    assert read_parquet_rows(
        spark, f"{folder}/feed/quarantine", "doc_id", "reason"
    ) == [(1, "error_reply"), (2, "bad_time")]


def test_unusable_documents_are_reported(spark, folder):
    air_df = table(spark, "air_history", [{"hourly": None}, {"hourly": {"time": []}}])
    weather_df = table(
        spark,
        "weather_history",
        [{"daily": {"time": ["2025-01-01"], "windspeed_10m_mean": []}}],
    )
    assert rebuild_daily_table(air_df, weather_df, folder).count() == 0
    assert read_parquet_rows(
        spark, f"{folder}/unusable_documents", "source", "doc_id", "defect"
    ) == [
        ("history_air", 1, "no_times"),
        ("history_weather", 1, "unequal_arrays"),
    ]


def test_hourly_merge_is_independent_of_input_batching(spark, awkward_data, folder):
    history_df, polls_df = read_tables(
        spark, awkward_data, "air_history", "air_current"
    )
    for predicate in (
        "pmod(doc_id, 2) = 0",
        "pmod(doc_id, 2) = 1",
        "pmod(doc_id, 3) = 0",
    ):
        merged_df = readings.merge_hourly_air(
            history_df.filter(predicate), polls_df.filter(predicate), folder
        )
    assert_matches_sql(merged_df, awkward_data, HOURLY_AIR_MERGE_SQL)
    defects = set(
        read_parquet_rows(spark, f"{folder}/hourly_problems", "source", "defect")
    )
    history_defects = {
        ("history_air", defect) for defect in ("bad_time", "no_times", "unequal_arrays")
    }
    assert defects == {("air", "bad_time"), *history_defects}


def test_compaction_accounts_for_every_row(spark, awkward_data, folder):
    loads_df = read_table(spark, awkward_data, "daily_warehouse")
    daily_table.compact_loads(loads_df.filter("row_id < 500"), folder)
    total_copies = sum(
        count
        for (count,) in collect_rows(
            daily_table.compact_loads(loads_df, folder), "copies"
        )
    )
    undated_count = (
        spark.read.parquet(f"{folder}/undated").select("row_id").distinct().count()
    )
    assert undated_count > 0 and total_copies + undated_count == loads_df.count()


def test_reply_upsert_is_idempotent_for_measures(spark, folder):
    def make_reply(station, source, values, status=200):
        payload = json.dumps({"daily": {"time": [str(DAY)], **values}})
        return {
            "station_id": station,
            "source": source,
            "start_date": DAY,
            "status": status,
            "payload": payload,
        }

    loads = [
        {"station_id": station, "date": DAY, "pm10": 1.0, "ozone": 2.0}
        for station in (1, 2)
    ]
    warehouse_df = table(spark, "daily_warehouse", loads)
    replies = [
        make_reply(station, "daily_air", {"pm10": [30]}) for station in (1, 2, 3)
    ]
    replies += [
        make_reply(1, "daily_weather", {}),
        make_reply(2, "daily_weather", {}, 500),
        make_reply(3, "daily_weather", {}),
    ]
    for expected_change in ("inserted", "updated"):
        daily_table.seed_daily_table(station_days(warehouse_df), folder)
        merged_df = daily_table.upsert_daily_replies(
            table(spark, "api_replies", replies), folder
        )
        assert collect_rows(merged_df, "station_id", "pm10", "ozone", "change") == [
            (1, 30.0, None, "updated"),
            (2, 1.0, 2.0, "kept"),
            (3, 30.0, None, expected_change),
        ]
    assert set(
        read_parquet_rows(spark, f"{folder}/rejected_replies", "reply_id", "reason")
    ) == {(5, "http_error")}


def test_version_history_matches_sql_when_days_are_split_into_chunks(
    spark, awkward_data
):
    versions_df = daily_table.build_daily_version_history(
        read_table(spark, awkward_data, "daily_warehouse"), piece_rows=5
    )
    assert_matches_sql(versions_df, awkward_data, WAREHOUSE_VERSION_HISTORY_SQL)


def test_json_export_round_trips_daily_table(spark, awkward_data):
    exported_df = queries.clean_json_export(spark, awkward_data)
    columns = ["station_id", "date", *DAILY_MEASURES]
    expected = run_sql(awkward_data, f"WITH {DAILY_VIEWS} FROM station_days")
    assert_same_rows(
        collect_rows(exported_df, *columns), collect_rows(expected, *columns)
    )
    for row in collect_records(exported_df):
        parsed = json.loads(row.pop("record"), parse_constant=pytest.fail)
        assert list(parsed) == columns and parsed == {
            **row,
            "date": f"{row['date']}T00:00:00.000",
        }


def test_manifest_matches_monthly_aggregates(spark, awkward_data):
    expected = run_sql(
        awkward_data,
        f"""WITH {DAILY_VIEWS} SELECT CAST(date_trunc('month', date) AS DATE), count(*), count(DISTINCT station_id),
            min(date), max(date), sum(pm10) FROM station_days GROUP BY ALL""",
    )
    manifest_df = queries.publish_monthly_dataset(spark, awkward_data)
    assert_same_rows(collect_rows(manifest_df.drop("location")), collect_rows(expected))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_republishing_month_overwrites_only_its_partition(spark, folder, file_format):
    def make_station_days(pm10):
        rows = [
            {"date": date(2025, month, 9), "pm10": pm10, "ozone": math.nan}
            for month in (2, 3)
        ]
        return station_days(table(spark, "daily_warehouse", rows))

    publish.publish_months(make_station_days(1.5), folder, file_format)
    february_files = sorted(Path(folder, "month=2025-02-01").iterdir())
    publish.publish_months(
        make_station_days(7.5), folder, file_format, month=date(2025, 3, 20)
    )
    assert sorted(Path(folder, "month=2025-02-01").iterdir()) == february_files
    assert collect_rows(
        publish.read_manifest(spark, folder, file_format),
        "location",
        "row_count",
        "pm10_sum",
    ) == [
        (f"{folder}/month=2025-02-01", 1, 1.5),
        (f"{folder}/month=2025-03-01", 1, 7.5),
    ]


def test_published_files_are_sorted_by_station_and_date(spark, awkward_data, folder):
    publish.publish_months(read_station_days(spark, awkward_data), folder)
    files = list(Path(folder).glob("month=*/*.parquet"))
    assert files
    for file in files:
        keys = [
            (row["station_id"], row["date"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_timeline_is_globally_sorted_across_files(spark, folder, settings):
    settings(adaptive_coalescePartitions_enabled="false")
    snapshots_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "id % 7 AS station_id",
        "timestamp_seconds(id * 37 % 101) AS timestamp",
    )
    publish.write_timeline(snapshots_df, folder)
    files = sorted(Path(folder, "timeline").glob("*.parquet"))
    timestamps = [
        ts for file in files for ts in pq.read_table(file)["timestamp"].to_pylist()
    ]
    assert (
        len(files) > 1 and len(timestamps) == 500 and timestamps == sorted(timestamps)
    )
