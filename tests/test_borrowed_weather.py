"""Tests for weather imputation results and shuffle volume. All rows, valid or corrupted, are synthetic."""

import math

import pytest

from airshed.geo.borrowed_weather import (
    impute_weather_from_neighbours,
    find_candidate_donors,
)
from tests.builders import at, table
from tests.compare import collect_rows
from tests.metrics import count_shuffled_rows


def air(station, hour, **fields):
    return {
        "station_id": station,
        "utc_offset_seconds": 0,
        "current": {"time": f"{at(hour):%Y-%m-%dT%H:%M}"},
        **fields,
    }


def weather(station, hour, temperature=1.0, **fields):
    observation = {"time": f"{at(hour):%Y-%m-%dT%H:%M}", "temperature": temperature}
    return {
        "station_id": station,
        "utc_offset_seconds": 0,
        "current_weather": observation,
        **fields,
    }


def collinear_stations(count):
    return [{"latitude": i / 100, "longitude": 0} for i in range(count)]


@pytest.fixture
def borrow(spark, settings):
    settings(autoBroadcastJoinThreshold=-1)

    def run_imputation(*tables):
        names = ("air_current", "weather_current", "stations")
        return impute_weather_from_neighbours(
            *(table(spark, name, rows) for name, rows in zip(names, tables))
        )

    return run_imputation


def test_unused_weather_rows_are_shuffled_once(spark, borrow):
    polls = [
        weather(station, quarter / 4)
        for station in range(2, 12)
        for quarter in range(1000)
    ]
    assert count_shuffled_rows(
        spark, lambda: borrow([air(1, 100)], polls, collinear_stations(11))
    ) < 1.5 * len(polls)


def test_donors_far_from_all_query_points_are_shuffled_once(spark, settings):
    settings(autoBroadcastJoinThreshold=-1)
    locations_df = spark.range(1000).selectExpr(
        "0D AS latitude", "id / 10 AS longitude", "0 AS slot"
    )
    queries_df = locations_df.filter("longitude = 0").selectExpr("*", "5 AS second")
    donors_df = locations_df.selectExpr("*", "9 AS covers_until", "99 AS covers_from")
    assert (
        count_shuffled_rows(spark, lambda: find_candidate_donors(queries_df, donors_df))
        < 1.5 * 1000
    )


def test_imputes_across_time_slots_with_nulls_and_duplicates(borrow):
    before_1970 = -500_001
    readings = [
        air(1, 0),
        air(1, 23.75),
        air(1, 48),
        air(1, before_1970),
        air(None, 0),
        air(4, 0),
        air(2, -6),
    ]
    readings += [
        air(1, 0, doc_id=1),
        air(1, 0, utc_offset_seconds=None),
        {},
        air(1, 0.25),
        air(1, 0),
    ]
    polls = [
        weather(2, -6, 1),
        weather(2, 29.75, 2),
        weather(2, 29.75, math.nan),
        weather(2, 54.25, 4),
    ]
    polls += [
        weather(2, before_1970 - 6, 5),
        weather(3, 1, 6),
        weather(None, 0),
        weather(2, -6, 1, doc_id=1),
        {},
    ]
    imputed_df = borrow(readings, polls, [*collinear_stations(3), {}])
    assert collect_rows(
        imputed_df, "doc_id", "weather_station_id", "weather_doc_id", "temperature"
    ) == [
        (1, 2, 1, 1.0),
        (2, 2, 3, None),
        (3, None, None, None),
        (4, 2, 5, 5.0),
        (5, None, None, None),
        (6, None, None, None),
        (11, 3, 6, 6.0),
        (12, 2, 1, 1.0),
    ]


def test_empty_inputs_produce_no_imputed_weather(borrow):
    assert collect_rows(borrow([air(1, 0)], [], []), "doc_id", "weather_doc_id") == [
        (1, None)
    ]
    assert collect_rows(borrow([], [weather(2, 0)], collinear_stations(2))) == []
