"""Tests for column expressions. The malformed input strings are synthetic."""

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from airshed.functions import json_text, names, sphere, times, values
from airshed.operators.frames import create_small_df
from tests.compare import collect_rows


def evaluate(spark, expression, inputs, data_type="string"):
    df = create_small_df(
        spark, list(enumerate(inputs)), f"number int, value {data_type}"
    )
    return [
        value
        for _, value in collect_rows(df.select("number", expression.alias("result")))
    ]


@pytest.mark.parametrize(
    ("parse", "valid", "meaning", "invalid"),
    [
        (
            times.parse_date,
            "2024-02-29",
            date(2024, 2, 29),
            ["2025-02-29", "2024-2-29", "2024-02-29T00:00"],
        ),
        (
            times.parse_wall_clock,
            "2025-03-30T02:30",
            datetime(2025, 3, 30, 2, 30),
            [
                "2025-03-30T24:00",
                "2025-03-30 02:30",
                "2025-03-30T02:30:00",
                "0000-01-01T00:00",
            ],
        ),
        (
            times.parse_offset_time,
            "2025-03-30T02:30:15-05:30",
            datetime(2025, 3, 30, 8, 0, 15),
            [
                "2025-03-30T02:30:15",
                "2025-03-30T02:30+01:00",
                "2025-03-30T02:30:60Z",
                "2025-03-30T02:30:15+01:60",
            ],
        ),
        (
            times.parse_record_time,
            "2025-03-30T02:30:00.250Z",
            datetime(2025, 3, 30, 2, 30, 0, 250_000),
            ["2025-03-30T02:30:00Z", "2025-03-30T02:30:00.000+00:00"],
        ),
        (
            times.parse_stamp,
            "2025-03-30_02-30",
            datetime(2025, 3, 30, 2, 30),
            ["2025-03-30_02:30", "2025-03-30_02-60"],
        ),
    ],
)
def test_time_parsers_require_exact_format(spark, parse, valid, meaning, invalid):
    rejected = [None, "", f" {valid}", f"{valid}\n", valid.replace("2", "２"), *invalid]
    assert evaluate(spark, parse("value"), [valid, *rejected]) == [meaning] + [
        None
    ] * len(rejected)


def test_conversions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59)
    assert evaluate(
        spark,
        times.wall_clock_as_utc("value"),
        [dst_gap_time, pre_epoch_time],
        "timestamp_ntz",
    ) == [dst_gap_time, pre_epoch_time]
    assert evaluate(
        spark, times.format_stamp("value"), [dst_gap_time], "timestamp"
    ) == ["2025-03-30_02-30"]
    assert evaluate(spark, times.utc_date("value"), [pre_epoch_time], "timestamp") == [
        pre_epoch_time.date()
    ]


def test_local_to_utc_returns_null_for_invalid_offset(spark):
    utc_timestamp = times.local_to_utc("TIMESTAMP_NTZ '2025-01-02 00:00:00'", "value")
    actual = evaluate(spark, utc_timestamp, [64800, 64801, None, -(2**63)], "bigint")
    assert actual == [datetime(2025, 1, 1, 6), None, None, None]


def test_run_stamps_are_in_utc():
    assert (
        times.run_stamp(datetime(2025, 4, 8, 1, 5, tzinfo=timezone(timedelta(hours=2))))
        == "2025-04-07_23-05"
    )
    assert times.run_stamp(datetime(2025, 4, 8, 1, 5)) == "2025-04-08_01-05"


def test_is_json_object_accepts_only_standard_json_objects(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r\n', '{"a": 1, "a": 2}', '{"": 1e999}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid += ['{"a": "tab\there"}', '{"a": {"b": tru}}', '{"a": 01}']
    assert evaluate(spark, json_text.is_json_object("value"), valid + invalid) == [
        True
    ] * 4 + [False] * len(invalid)


def test_array_elements_preserve_json_type(spark):
    elements = [{"a": 12.0, "b": 12}, '{"a": 1}', 3, [True]]
    inputs = [json.dumps(elements), "[]", "[{}", "[{}] x", "[{}],[]", "{}"]
    parsed, empty, *invalid = evaluate(
        spark, json_text.json_array_elements("value"), inputs
    )
    assert repr([json.loads(text) for text in parsed]) == repr(elements)
    assert empty == [] and invalid == [None] * 4


def test_extract_source_uses_longest_matching_prefix(spark):
    file_names = [
        "air_x.json",
        "air_quality_x.json",
        "AIR_x.json",
        "air_x.json.tmp",
        "air.json",
    ]
    actual = evaluate(
        spark, names.extract_source("value", ["air", "air_quality"]), file_names
    )
    assert actual == ["air", "air_quality", None, None, None]


def test_non_finite_values_become_null(spark):
    df = create_small_df(
        spark,
        list(enumerate([-1.5, math.nan, math.inf, -math.inf, None])),
        "id bigint, value double",
    )
    assert collect_rows(values.null_non_finite(df)) == [
        (0, -1.5),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_lower_median(spark):
    arrays = [[3.0, 1.0, 2.0], [4.0, 1.0, 3.0, 2.0], []]
    assert evaluate(spark, values.lower_median("value"), arrays, "array<double>") == [
        2.0,
        2.0,
        None,
    ]


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(0, 30, numPartitions=7).select(
        lit(0.1).alias("flat"), (col("id") * 0.3).alias("rising")
    )
    actual = df.agg(
        values.correlation("flat", "rising"), values.correlation("rising", "-rising")
    ).first()
    assert tuple(actual) == (None, pytest.approx(-1))


def test_distance_handles_antimeridian_crossing(spark):
    distance = sphere.distance_m("0D", "179.5D", "0D", "value")
    assert evaluate(spark, distance, [-179.5, 179.5, -0.5], "double") == [
        111_195,
        0,
        20_015_087,
    ]
