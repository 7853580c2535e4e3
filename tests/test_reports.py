"""Tests for reports and data quality checks that have no exact SQL equivalent."""

import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from airshed.quality import registry
from airshed.quality.queries import unit_label_audit
from airshed.reports import queries
from airshed.reports.charts import select_minimal_points, simplify_series
from airshed.schemas import POLLUTANTS
from airshed.sources.expected_sql import AIR_VIEWS, utc
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.metrics import shuffled_bytes


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, test_data, awkward_data):
    return str(test_data / "sf0.01") if request.param == "sample" else awkward_data


def test_unit_label_audit_reports_units_that_differ_from_most_common(
    spark, awkward_tables, awkward_data
):
    capture_times = defaultdict(list)
    unit_counts = defaultdict(Counter)
    for source, column in (
        ("air", "current_units"),
        ("weather", "current_weather_units"),
    ):
        for row in {
            row["doc_id"]: row for row in awkward_tables[f"{source}_current"]
        }.values():
            for variable, label in (row[column] or {}).items():
                if label is not None:
                    unit = unicodedata.normalize("NFKC", label).strip(" ")
                    capture_times[source, row["station_id"], variable, unit].append(
                        row["captured_at"]
                    )
                    unit_counts[source, variable][unit] += 1
    most_common_units = {
        key: max(sorted(counts), key=counts.get) for key, counts in unit_counts.items()
    }
    expected = [
        (
            source,
            station,
            variable,
            unit,
            most_common_units[source, variable],
            len(times),
            min(times),
            max(times),
        )
        for (source, station, variable, unit), times in capture_times.items()
        if unit != most_common_units[source, variable]
    ]
    assert {row[3] for row in expected} == {"", "mg/m3"}
    assert_same_rows(collect_rows(unit_label_audit(spark, awkward_data)), expected)


def test_unit_aggregation_does_not_shuffle_a_map_per_document(spark):
    polls_df = spark.range(40_000).selectExpr(
        "'air' AS source",
        "1L AS station_id",
        "id % 20000 AS doc_id",
        "timestamp_seconds(id % 20000) AS captured_at",
        "map_from_entries(transform(sequence(1, 20), n -> (concat('variable_', n), 'ppm'))) AS units",
    )
    units_df = registry._aggregate_units(polls_df)
    assert [row.documents for row in units_df.collect()] == [20_000] * 20
    assert 0 < shuffled_bytes(units_df) < 100 * 40_000


def test_unit_maps_differing_only_in_null_position_are_distinct(spark):
    unit_maps = [
        {"a": None, "b": "c"},
        *[{"a": "b", "c": None}] * 2,
        *[{"a": "x", "b": "x"}] * 3,
        {},
        None,
    ]
    polls_df = spark.createDataFrame(
        [*enumerate(unit_maps)] * 2, "doc_id bigint, units map<string, string>"
    ).selectExpr(
        "*",
        "'air' AS source",
        "bigint(NULL) AS station_id",
        "timestamp_seconds(doc_id) AS captured_at",
    )
    mismatches = collect_rows(
        registry.find_unit_mismatches(polls_df),
        "station_id",
        "variable",
        "unit",
        "usual_unit",
        "documents",
    )
    assert mismatches == [(None, "a", "b", "x", 2), (None, "b", "c", "x", 1)]


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    readings = run_sql(
        data_dir,
        f"WITH {AIR_VIEWS} SELECT *, strftime(instant, '%Y-%m-%d') AS day FROM air_readings",
    )
    readings = readings.to_pandas()
    periods = {"all": readings, **dict(list(readings.groupby("day")))}
    values = {
        (name, period): pdf[name].dropna()
        for period, pdf in periods.items()
        for name in POLLUTANTS
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_pollutant_percentiles(spark, data_dir))
    }
    assert estimates.keys() == {key for key, series in values.items() if len(series)}
    for key, (count, *percentiles) in estimates.items():
        assert count == len(values[key]) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.98)):
            assert (values[key] < estimate).mean() <= quantile + 0.005 and (
                values[key] <= estimate
            ).mean() >= quantile - 0.005


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"SELECT CAST({utc('captured_at')} AS DATE), station_id, current.time FROM air_current"
    rows = collect_rows(run_sql(data_dir, sql))
    estimates = collect_rows(queries.approx_reporting_stations(spark, data_dir))
    assert {day: count for day, count, *_ in estimates} == Counter(
        row[0] for row in rows
    )
    for day, _, *approx_counts in estimates:
        exact_counts = []
        for window_days in (1, 7):
            station_times = {
                row[1:] for row in rows if day - timedelta(window_days) < row[0] <= day
            }
            exact_counts += [
                len(dict(station_times)),
                sum(time is not None for _, time in station_times),
            ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def max_interpolation_error(times, values, keep_mask):
    return np.abs(np.interp(times, times[keep_mask], values[keep_mask]) - values).max()


def brute_force_min_points(times, values, max_error):
    """Return the minimum point count that stays within max_error by checking every possible segment."""
    min_points = np.arange(1, len(times) + 1)
    for start in range(len(times) - 1):
        dx = times[start + 1 :] - times[start]
        dy = values[start + 1 :] - values[start]
        segment_errors = np.tril(np.abs(np.outer(dy / dx, dx) - dy)).max(axis=1)
        valid_ends = start + 1 + np.flatnonzero(segment_errors <= max_error)
        min_points[valid_ends] = np.minimum(
            min_points[valid_ends], min_points[start] + 1
        )
    return min_points[-1]


POINTS = st.lists(
    st.tuples(st.integers(1, 9), st.integers(-20, 20)), min_size=1, max_size=30
)


@hypothesis_settings(deadline=None, database=None)
@given(POINTS, st.integers(1, 12), st.sampled_from([1, 2, 4]))
def test_simplification_keeps_minimum_number_of_points(points, repeats, damping):
    times = np.cumsum([step for step, _ in points * repeats])
    values = np.array([value / damping for _, value in points * repeats])
    keep_mask = select_minimal_points(times, values, 5.0)
    assert (
        keep_mask[0]
        and keep_mask[-1]
        and max_interpolation_error(times, values, keep_mask) <= 5 + 1e-9
    )
    assert keep_mask.sum() == brute_force_min_points(times, values, 5 + 1e-9)


@pytest.mark.parametrize(
    ("values", "fewest"),
    [
        ([0, 1, 2] * 2000, 2),
        ([100, 20] + [24, 16] * 200 + [20], 3),
        ([7] * 30_000 + [90] + [7] * 30_000, 5),
    ],
)
def test_simplification_has_no_segment_length_limit(values, fewest):
    assert (
        select_minimal_points(
            np.arange(len(values)), np.array(values, float), 5.0
        ).sum()
        == fewest
    )


def test_multi_year_constant_series_keeps_only_endpoints(spark):
    daily_df = spark.range(1400).selectExpr(
        "1 AS station_id", "timestamp_seconds(id * 86400) AS instant", "9D AS pm2_5"
    )
    assert simplify_series(daily_df).where("kept").count() == 2


def test_chart_series_is_near_minimal_and_within_tolerance(spark, awkward_data):
    flagged_df = queries.chart_series_simplify(spark, awkward_data)
    sql = f"WITH {AIR_VIEWS} SELECT station_id, instant, pm2_5 FROM air_readings WHERE pm2_5 NOT NULL"
    expected_series = run_sql(awkward_data, sql)
    assert collect_rows(flagged_df.drop("kept")) == collect_rows(expected_series)
    for _, station_pdf in (
        flagged_df.toArrow().to_pandas().sort_values("instant").groupby("station_id")
    ):
        times = station_pdf["instant"].astype("int64").to_numpy()
        values = station_pdf["pm2_5"].to_numpy()
        keep_mask = station_pdf["kept"].to_numpy()
        assert (
            keep_mask[0]
            and keep_mask[-1]
            and max_interpolation_error(times, values, keep_mask) <= 5.000001
        )
        assert keep_mask.sum() <= 1.1 * brute_force_min_points(times, values, 5.0)
