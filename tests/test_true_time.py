"""Tests for converting hourly history to UTC. All documents, valid or malformed, are synthetic test data."""

import math
import re
from contextlib import suppress
from datetime import UTC, datetime
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq

from airshed.plans.queries import hourly_history_utc
from airshed.plans.true_time import write_utc_hours
from tests.builders import table
from tests.compare import assert_same_rows, collect_rows, read_parquet_rows


def expected_instants(document):
    """Yield (position, local time, UTC instant) for each valid timestamp, using Python's time zone rules."""
    zone, seen = ZoneInfo(document["timezone"]), set()
    for position, raw_time in enumerate(document["hourly"]["time"]):
        with suppress(ValueError):
            if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d", raw_time or ""):
                local_time = datetime.strptime(raw_time, "%Y-%m-%dT%H:%M")
                instant = local_time.replace(
                    tzinfo=zone, fold=raw_time in seen
                ).astimezone(UTC)
                seen.add(raw_time)
                if instant.astimezone(zone).replace(tzinfo=None) == local_time:
                    yield position, local_time, instant.replace(tzinfo=None)


def test_utc_history_matches_python_reference_on_sample_data(spark, test_data):
    folder = test_data / "sf0.01"
    zones = available_timezones()
    expected = {}
    for document in (
        pq.read_table(folder / "air_history.parquet").sort_by("doc_id").to_pylist()
    ):
        hourly = document["hourly"] or {}
        has_equal_lengths = (
            len({len(values) for values in hourly.values() if values is not None}) == 1
        )
        if hourly.get("time") and has_equal_lengths and document["timezone"] in zones:
            for position, local_time, instant in expected_instants(document):
                pm10 = hourly["pm10"] and hourly["pm10"][position]
                pm10 = pm10 if math.isfinite(pm10 or 0) else None
                offset = int((local_time - instant).total_seconds())
                expected[document["station_id"], instant] = (
                    local_time,
                    offset,
                    document["doc_id"],
                    pm10,
                )
    result_df = hourly_history_utc(spark, str(folder))
    assert_same_rows(
        collect_rows(result_df, *result_df.columns[:6]),
        [(*key, *row) for key, row in expected.items()],
    )


def test_utc_conversion_applies_dst_rules_of_document_timezone(spark, folder):
    times = [
        "2024-03-10T01:00",
        "2024-03-10T02:00",
        "2024-03-10T03:00",
        *["2024-11-03T01:00"] * 3,
        "soon",
    ]
    zones = ["America/New_York", "america/new_york", "+01:00", "PST", None]
    hourly = {"time": times, "pm10": [*range(7)]}
    history_df = table(
        spark, "air_history", [{"timezone": zone, "hourly": hourly} for zone in zones]
    )
    assert collect_rows(
        write_utc_hours(history_df, folder), "instant", "offset_seconds", "pm10"
    ) == [
        (datetime(2024, 3, 10, 6), -18_000, 0),
        (datetime(2024, 3, 10, 7), -14_400, 2),
        (datetime(2024, 11, 3, 5), -14_400, 3),
        (datetime(2024, 11, 3, 6), -18_000, 5),
    ]
    rejected = [
        (1, 1, "skipped_time"),
        (1, 6, "bad_time"),
        *((n, None, "unknown_zone") for n in (2, 3, 4, 5)),
    ]
    assert (
        read_parquet_rows(spark, f"{folder}/quarantine", "doc_id", "pos", "reason")
        == rejected
    )
