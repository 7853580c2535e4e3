"""Tests for hourly merge precedence, shuffle volume and file layout. All rows, valid or malformed, are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airshed.plans.readings import merge_hourly_air
from tests.builders import at, table
from tests.compare import collect_rows
from tests.metrics import count_shuffled_rows


def poll(station_id, hour, pm10=1.0, offset_seconds=0, **overrides):
    current = {"time": f"{at(hour):%Y-%m-%dT%H:%M}", "pm10": pm10}
    return {
        "station_id": station_id,
        "utc_offset_seconds": offset_seconds,
        "current": current,
        **overrides,
    }


def document(station_id, hours, pm10=None, **overrides):
    return {
        "station_id": station_id,
        "hourly": {"time": [f"{at(h):%Y-%m-%dT%H:%M}" for h in hours], "pm10": pm10},
        **overrides,
    }


@pytest.fixture
def merge(spark, folder):
    def run_merge(documents, polls):
        return merge_hourly_air(
            table(spark, "air_history", documents),
            table(spark, "air_current", polls),
            folder,
        )

    return run_merge


def test_merge_shuffles_each_hourly_row_once(spark, merge):
    documents = [document(station_id, range(50, 150)) for station_id in range(30)]
    polls = [poll(station_id, hour) for station_id in range(30) for hour in range(100)]
    assert count_shuffled_rows(spark, lambda: merge(documents, polls)) < 1.1 * 6000


@pytest.mark.parametrize(
    "repeats",
    [[poll(1, 0, doc_id=0)] * 6000, [poll(n % 30, n // 600) for n in range(6000)]],
)
def test_repeated_polls_are_deduplicated_before_shuffle(spark, merge, repeats):
    polls = [poll(station_id, hour) for station_id in range(30) for hour in range(10)]
    assert (
        count_shuffled_rows(spark, lambda: merge([], polls + repeats))
        < len(repeats) / 3
    )


def test_refetched_day_is_deduplicated_before_shuffle(spark, merge):
    assert (
        count_shuffled_rows(spark, lambda: merge([document(1, range(24))] * 250, []))
        < 6000 / 3
    )


def test_writes_one_file_per_month_partition_sorted_by_day(merge, folder):
    assert (
        merge(
            [document(station_id, range(0, 240, 12)) for station_id in range(20)], []
        ).count()
        == 400
    )
    files = sorted(Path(folder, "hourly_air").rglob("*.parquet"))
    assert [file.parent.name for file in files] == [
        "month=2025-03-01",
        "month=2025-04-01",
    ]
    days = [day for file in files for day in pq.read_table(file)["_day"].to_pylist()]
    assert days == sorted(days)


@pytest.mark.parametrize("copies", [1, 5])
def test_merge_with_nulls_is_independent_of_duplicate_count(merge, copies):
    documents = [
        document(1, [0, 1], [1, 2], doc_id=1),
        document(1, [1, 1], [3, None], doc_id=2),
    ]
    documents += [document(None, [0], [4], doc_id=3)] * 2 + [
        document(1, [], doc_id=4),
        {"doc_id": 5},
    ]
    polls = [
        poll(1, 1, 9, doc_id=10),
        poll(1, 2, 5, doc_id=11),
        *[poll(1, 2, None, doc_id=12)] * 2,
    ]
    polls += [
        poll(1, 2, 6, 3600, doc_id=13),
        poll(1, 2, 7, None, doc_id=14),
        poll(1, 2, 8, None, doc_id=15),
    ]
    polls += [
        poll(None, 3, 1, None, doc_id=16),
        poll(None, 3, 2, None, doc_id=17),
        {"doc_id": 18},
    ]
    polls += [poll(1, 2, 9, doc_id=None), poll(1, 4, 9, doc_id=None)]
    polls += [poll((1, None)[hour % 2], hour, doc_id=hour) for hour in range(100, 200)]
    merged_df = merge(documents, polls * copies).filter(
        "doc_id < 100 OR doc_id IS NULL"
    )
    assert collect_rows(
        merged_df, "station_id", "time", "occurrence", "origin", "doc_id", "pm10"
    ) == [
        (1, at(0), 1, "history", 1, 1.0),
        (1, at(1), 1, "history", 2, 3.0),
        (1, at(1), 2, "history", 2, None),
        (1, at(2), 1, "poll", 13, 6.0),
        (1, at(2), 2, "poll", 12, None),
        (1, at(2), 3, "poll", 15, 8.0),
        (1, at(4), 1, "poll", None, None),
        (None, at(0), 1, "history", 3, 4.0),
        (None, at(0), 2, "history", 3, 4.0),
        (None, at(3), 1, "poll", 17, 2.0),
    ]


def test_merging_empty_input_is_noop(merge):
    assert collect_rows(merge([], [])) == []
    stored_rows = collect_rows(merge([document(1, [0])], [poll(1, 1)]))
    assert len(stored_rows) == 2 and collect_rows(merge([], [])) == stored_rows
