"""Tests for neighbour comparison results and shuffle volume. All rows, valid or malformed, are synthetic."""

import math
from datetime import date, timedelta

import pytest

from airshed.geo import neighbours
from airshed.geo.level_shifts import detect_level_segments
from airshed.sources.daily import station_days
from tests.builders import table
from tests.compare import collect_rows
from tests.metrics import count_shuffled_rows

LEAP_DAY = date(2024, 2, 29)
MARCH = date(2024, 3, 1)
LONG_AGO = date(1900, 12, 31)


def collinear_stations(count):
    return [{"latitude": i / 100, "longitude": 0} for i in range(count)]


def make_station_days(spark, readings):
    rows = [dict(zip(("station_id", "date", "pm10"), reading)) for reading in readings]
    return station_days(table(spark, "daily_warehouse", rows), ["pm10"])


def test_daily_row_is_shuffled_once_per_neighbour(spark, settings):
    settings(autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=False)
    readings = [
        (station_id, MARCH + timedelta(day), 10)
        for station_id in range(1, 21)
        for day in range(365)
    ]
    daily_df = make_station_days(spark, readings)
    stations_df = table(spark, "stations", collinear_stations(20))
    # A row is shuffled once to keep the latest load, once for the join, and once each for its station and five neighbours.
    assert count_shuffled_rows(
        spark, lambda: detect_level_segments(daily_df, stations_df)
    ) < 9 * len(readings)


def test_skewed_neighbour_key_is_spread_across_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled=False)
    stations_df = table(spark, "stations", [{"latitude": 0, "longitude": 0}] * 1200)
    daily_df = make_station_days(
        spark,
        [
            (station_id, MARCH + timedelta(day), 10)
            for station_id in range(1, 1201)
            for day in range(31)
        ],
    )
    partition_ids_df = neighbours._get_neighbour_daily_values(
        daily_df, stations_df, 1
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        size for _, size in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("popular", [False, True])
def test_medians_handle_gaps_nulls_and_duplicates(spark, popular):
    readings = [
        (1, LEAP_DAY, 99),
        (1, LEAP_DAY, 10),
        (2, LEAP_DAY, 20),
        (3, LEAP_DAY, 30),
        (4, LEAP_DAY, 40),
    ]
    readings += [
        (1, MARCH, 11),
        (2, MARCH, 21),
        (2, MARCH, None),
        (3, MARCH, 31),
        (None, MARCH, 1),
        (1, None, 1),
    ]
    readings += [
        (1, LONG_AGO, 12),
        (2, LONG_AGO, math.nan),
        (3, LONG_AGO, 0),
        (-1, LONG_AGO, 5),
    ]
    stations_without_readings = [{"latitude": 0, "longitude": 0}] * (
        1200 if popular else 0
    )
    stations_df = table(
        spark,
        "stations",
        [*[{"latitude": 0, "longitude": 0}] * 3, {}, *stations_without_readings],
    )
    assert collect_rows(
        neighbours.compute_neighbour_medians(
            make_station_days(spark, readings), stations_df
        )
    ) == [
        (1, LEAP_DAY, 10.0, 20.0, 2),
        (1, MARCH, 11.0, 31.0, 1),
        (2, LEAP_DAY, 20.0, 10.0, 2),
        (3, LEAP_DAY, 30.0, 10.0, 2),
        (3, MARCH, 31.0, 11.0, 1),
    ]


def test_duplicate_station_is_counted_twice(spark):
    stations_df = table(
        spark,
        "stations",
        [*collinear_stations(2), {"station_id": 2, **collinear_stations(2)[1]}],
    )
    medians_df = neighbours.compute_neighbour_medians(
        make_station_days(spark, [(1, MARCH, 10), (2, MARCH, 20)]), stations_df
    )
    assert collect_rows(medians_df) == [
        (1, MARCH, 10.0, 20.0, 2),
        (2, MARCH, 20.0, None, 2),
    ]


def test_empty_tables_return_no_segments(spark):
    assert (
        collect_rows(
            detect_level_segments(
                make_station_days(spark, []),
                table(spark, "stations", collinear_stations(2)),
            )
        )
        == []
    )
    assert (
        collect_rows(
            detect_level_segments(
                make_station_days(spark, [(1, MARCH, 10)]), table(spark, "stations", [])
            )
        )
        == []
    )
