"""Small synthetic test cases with hand-calculated expected results, independent of the reference SQL."""

import math
from datetime import date, timedelta
from itertools import pairwise, product

import numpy as np
import pytest

from airshed.catalogue import all_queries
from airshed.geo.level_shifts import find_optimal_segments
from tests.builders import at, write_data_folder
from tests.compare import assert_same_rows, collect_rows

MONDAY = date(2025, 1, 6)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return collect_rows(
            all_queries()[name](spark, write_data_folder(tmp_path, **tables)), *columns
        )

    return run_query


def polls(*readings):
    """Build one poll for each (hour offset from noon, values) pair."""
    payloads = (
        {"time": f"{at(hour):%Y-%m-%dT%H:%M}", **values} for hour, values in readings
    )
    return [{"utc_offset_seconds": 0, "current": payload} for payload in payloads]


def series(measure, values_by_hour):
    return polls(
        *((hour, {measure: value}) for hour, value in dict(values_by_hour).items())
    )


def days(station_id, measure, values_by_day):
    values = dict(values_by_day).items()
    return [
        {"station_id": station_id, "date": MONDAY + timedelta(day), measure: value}
        for day, value in values
    ]


@pytest.mark.parametrize(
    ("name", "source", "start", "end"),
    [
        ("source_air_daily", "daily_air", date(2025, 4, 7), date(2025, 4, 7)),
        ("source_weather_daily", "daily_weather", date(2025, 4, 7), date(2025, 4, 7)),
        ("source_air_history", "history_air", date(2024, 1, 1), date(2024, 1, 4)),
        (
            "source_weather_history",
            "history_weather",
            date(2024, 1, 1),
            date(2024, 1, 4),
        ),
    ],
)
def test_request_is_matched_to_latest_reply_if_any(run, name, source, start, end):
    attempts = [
        (1, 503, None),
        (1, 200, "{}"),
        (2, None, None),
        (3, 200, '{"a":1},{"b":2}] junk'),
    ]
    request_params = {"source": source, "start_date": start, "end_date": end}
    replies = [
        request_params | dict(zip(("station_id", "status", "payload"), attempt))
        for attempt in attempts
    ]
    verdicts = run(
        name,
        "station_id",
        "verdict",
        stations=[{"latitude": 1, "longitude": 2}] * 4,
        api_replies=replies,
    )
    assert verdicts == [
        (1, "accepted"),
        (2, "timeout"),
        (3, "bad_json"),
        (4, "no_reply"),
    ]


def test_aqi_without_matching_pollutant_is_labelled_unexplained(run):
    # PM2.5 at 20 ug/m3 and ozone at 100 ug/m3 each correspond to an AQI of 40.
    readings = [
        (20, 50, 40),
        (20, 100, 40),
        (20, 50, 70),
        (None, None, 5),
        (20, 50, None),
    ]
    air_polls = polls(
        *enumerate(
            dict(zip(("pm2_5", "ozone", "european_aqi"), values)) for values in readings
        )
    )
    shares = run(
        "dominant_pollutant_shares",
        "pollutant",
        "readings",
        "share",
        air_current=air_polls,
    )
    assert shares == [("ozone", 1, 0.25), ("pm2_5", 2, 0.5), ("unexplained", 2, 0.5)]


def test_validation_rules_apply_only_to_latest_load_per_day(run):
    loads = [
        {"precipitation": -9},
        {"pm10": 10, "pm2_5": 12.5, "temp_min": 3, "temp_max": 3, "ozone": -1},
    ]
    loads = [{"date": MONDAY, **row} for row in loads]
    violations = run(
        "implausible_daily_values", "rule", "excess", daily_warehouse=loads
    )
    assert violations == [("negative_ozone", 1), ("pm2_5_above_pm10", 2.5)]


def test_revisions_are_grouped_by_age_at_earlier_fetch(run):
    hours = ["2025-03-25T10:00", "2025-03-27T10:00", "2025-03-27T11:00"]
    fetches = [
        {"hourly": {"time": hours, "pm10": values}}
        for values in ([5, 6, 7], [5, 10, 7])
    ]
    assert run("history_revisions_by_age", air_history=fetches) == [
        ("pm10", 0, 2, 1, 2, 4),
        ("pm10", 2, 1, 0, 0, 0),
    ]


def test_stuck_sensor_run_requires_six_consecutive_readings(run):
    air_polls = series("pm10", dict.fromkeys([*range(6), *range(7, 12)], 4.0)) + series(
        "pm10", {11: 4.0}
    )
    assert run("stuck_sensor_runs", air_current=air_polls) == [
        (1, "pm10", at(0), at(5), 6, 4)
    ]


def test_spike_must_exceed_four_times_lower_median_of_surrounding_readings(run):
    air_polls = series("ozone", enumerate([10, 30, 41, 9, 20])) + series(
        "ozone", enumerate([10, 40, 10, 10], start=20)
    )
    assert run("sensor_spike_flags", air_current=air_polls) == [
        (1, at(2), "ozone", 3, 41, 10, 4)
    ]


def test_gaps_of_up_to_six_hours_are_interpolated(run):
    air_polls = series("pm10", {0: 10, 1: None, 3: 16, 10: 0})
    filled = run("hourly_gap_fill", "instant", "value", "filled", air_current=air_polls)
    assert filled == [
        (at(0), 10, False),
        (at(1), 12, True),
        (at(2), 14, True),
        (at(3), 16, False),
        (at(10), 0, False),
    ]


def test_rolling_ozone_window_includes_readings_from_previous_day(run):
    # The mean from 18:00 to 23:00 is 35. At 02:00 the first value falls outside the 8-hour window.
    air_polls = series(
        "ozone", {**dict(enumerate([10, 20, 30, 40, 50, 60], start=6)), 14: 100}
    )
    assert run("ozone_daily_max_8h", air_current=air_polls) == [
        (1, date(2025, 3, 27), 1, 35),
        (1, date(2025, 3, 28), 1, 50),
    ]


def test_trend_is_median_pairwise_slope_of_weekly_levels(run):
    # Weeks 0, 1 and 3 have levels 10, 16 and 13, giving pairwise slopes of 6, 1 and -1.5.
    loads = days(1, "pm2_5", {0: 10, 6: 500, 7: 16, 21: 13})
    assert run("station_pollution_trend", daily_warehouse=loads) == [(1, 3, 1, 2, 1)]


def test_grid_point_weights_stations_by_inverse_squared_distance(run):
    degrees_per_km = math.degrees(1000 / 6_371_000)
    stations = [
        {"latitude": degrees_per_km, "longitude": 0},
        {"latitude": -2 * degrees_per_km, "longitude": 0},
    ]
    loads = days(1, "pm2_5", {0: 10}) + days(2, "pm2_5", {0: 60})
    grid = run("pollution_grid_map", stations=stations, daily_warehouse=loads)
    assert_same_rows(grid, [(MONDAY, 0, 0, 2, 20.0)])


def test_level_shift_starts_new_segment(run):
    stations = [{"latitude": latitude, "longitude": 0} for latitude in (0, 0.01, 50)]
    loads = days(1, "pm10", enumerate([10] * 20 + [20] * 20)) + days(
        2, "pm10", enumerate([10] * 40)
    )
    loads += days(3, "pm10", enumerate([5] * 40))
    segments = run("station_level_shifts", stations=stations, daily_warehouse=loads)
    first, second = (
        (MONDAY + timedelta(start), MONDAY + timedelta(start + 19), 20)
        for start in (0, 20)
    )
    assert_same_rows(
        segments,
        [(1, *first, 1.0), (1, *second, 2.0), (2, *first, 1.0), (2, *second, 0.5)],
    )


@pytest.mark.parametrize("seed", range(5))
def test_segmentation_cost_matches_brute_force_minimum(seed):
    values = 2 * np.random.default_rng(seed).standard_normal(11)

    def compute_cost(starts):
        segments = [
            values[start:end] for start, end in pairwise([*starts, len(values)])
        ]
        return sum(
            len(segment) * segment.var() + 1 if len(segment) >= 2 else math.inf
            for segment in segments
        )

    all_segmentations = (
        np.flatnonzero([1, *split_flags]) for split_flags in product((0, 1), repeat=10)
    )
    assert compute_cost(
        np.unique(find_optimal_segments(values, 2, 1))
    ) == pytest.approx(min(map(compute_cost, all_segmentations)))
