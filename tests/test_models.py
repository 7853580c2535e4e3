"""Tests that validate models against reference solutions or on held-out data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, expr, when

from airshed.catalogue import discover_queries
from airshed.models import forecast, queries
from airshed.models.imputation import estimate_fine_particles
from airshed.models.network_index import fit_network_levels
from airshed.models.station_types import cluster_stations
from airshed.operators.frames import create_small_df
from airshed.schemas import DAILY_WEATHER, POLLUTANTS
from airshed.sources.daily import read_station_days
from airshed.sources.expected_sql import AIR_VIEWS, DAILY_VIEWS
from airshed.sources.polls import air_readings
from airshed.sources.tables import read_table
from tests.brute_force import min_node_by_component
from tests.builders import at, table, write_data_folder
from tests.compare import (
    to_arrow_table,
    assert_same_rows,
    collect_rows,
    run_sql,
    read_parquet_rows,
)

TRAINING_CUTOFF = queries.DAILY_TRAINING_END


def query_station_days(data_dir):
    return run_sql(data_dir, f"WITH {DAILY_VIEWS} FROM station_days").to_pandas()


def query_next_day_rows(data_dir, columns, target):
    statement = f"""WITH {DAILY_VIEWS} SELECT a.station_id, a.date, {columns} FROM station_days a
        LEFT JOIN station_days b ON b.station_id = a.station_id AND b.date = a.date + 1
        WHERE a.date >= '{TRAINING_CUTOFF}' AND a.{target} IS NOT NULL"""
    return collect_rows(run_sql(data_dir, statement))


def read_model_errors(spark, folder):
    return spark.read.parquet(f"{folder}/errors").first()


def test_forecast_outperforms_persistence_baseline(spark, test_data, folder):
    daily_df = read_station_days(
        spark, str(test_data / "sf0.01"), forecast.FEATURE_COLUMNS
    )
    forecasts_df = forecast.forecast_fine_particles(daily_df, TRAINING_CUTOFF, folder)
    scored_pdf = to_arrow_table(forecasts_df).to_pandas().dropna()
    errors = read_model_errors(spark, folder)
    assert (
        errors.scored == len(scored_pdf) > 1000
        and errors.model_error <= 0.97 * errors.baseline_error
    )
    assert errors.model_error == pytest.approx(
        (scored_pdf["predicted"] - scored_pdf["actual"]).abs().mean()
    )
    assert errors.baseline_error == pytest.approx(
        (scored_pdf["pm2_5"] - scored_pdf["actual"]).abs().mean()
    )

    # The saved model reproduces the forecasts when the history is truncated at the scoring date.
    scoring_date = TRAINING_CUTOFF + timedelta(5)
    features_df = forecast.build_next_day_features(
        daily_df.where(col("date") <= scoring_date), "pm2_5"
    )
    rescored_df = forecast.predict_fine_particles(
        features_df, LinearRegressionModel.load(f"{folder}/model")
    )
    scoring_date_dfs = (
        df.where(col("date") == scoring_date) for df in (rescored_df, forecasts_df)
    )
    assert_same_rows(
        *(collect_rows(df, "station_id", "predicted") for df in scoring_date_dfs)
    )


def test_training_excludes_data_on_or_after_cutoff(spark, awkward_data, folder):
    daily_df = read_station_days(spark, awkward_data, forecast.FEATURE_COLUMNS)
    perturbed = daily_df.withColumn(
        "pm2_5", expr(f"if(date >= '{TRAINING_CUTOFF}', 500, pm2_5)")
    )
    for name, df in (("original", daily_df), ("changed", perturbed)):
        forecast.forecast_fine_particles(df, TRAINING_CUTOFF, f"{folder}/{name}")
    original, perturbed = (
        LinearRegressionModel.load(f"{folder}/{name}/model")
        for name in ("original", "changed")
    )
    assert list(original.coefficients) == pytest.approx(list(perturbed.coefficients))


def test_exceedance_forecast_outperforms_base_rate(spark, test_data, folder):
    daily_df = read_station_days(
        spark, str(test_data / "sf0.1"), forecast.FEATURE_COLUMNS
    )
    scored_pdf = (
        to_arrow_table(forecast.forecast_exceedance(daily_df, TRAINING_CUTOFF, folder))
        .to_pandas()
        .dropna()
    )
    errors = read_model_errors(spark, folder)
    labels = scored_pdf["exceeds_next"].astype(float)
    assert labels.sum() >= 500 and errors.model_error <= 0.9 * errors.baseline_error
    assert errors.model_error == pytest.approx(
        ((scored_pdf["probability"] - labels) ** 2).mean()
    )
    assert LogisticRegressionModel.load(f"{folder}/model").numFeatures == 8


def test_forecasts_cover_every_day_of_edge_case_data(spark, awkward_data):
    forecasts = collect_rows(queries.next_day_pm_forecast(spark, awkward_data))
    assert [row[:-1] for row in forecasts] == query_next_day_rows(
        awkward_data, "a.pm2_5, b.pm2_5 AS actual", "pm2_5"
    )
    assert all(0 <= row[-1] < math.inf for row in forecasts)
    warnings = collect_rows(queries.exceedance_warning(spark, awkward_data))
    assert [row[:-1] for row in warnings] == query_next_day_rows(
        awkward_data, "a.pm10 > 50, b.pm10 > 50", "pm10"
    )
    assert all(0 <= row[-1] <= 1 for row in warnings)


@pytest.mark.parametrize("training_days", [0, 2])
def test_forecasts_handle_insufficient_training_data(spark, tmp_path, training_days):
    daily_rows = [
        {"date": TRAINING_CUTOFF + timedelta(n), "pm10": 70.0, "pm2_5": -1.0}
        for n in range(-training_days, 1)
    ]
    data_dir = write_data_folder(tmp_path, daily_warehouse=daily_rows)
    assert collect_rows(queries.next_day_pm_forecast(spark, data_dir)) == [
        (1, TRAINING_CUTOFF, -1.0, None, 0.0)
    ]
    assert collect_rows(queries.exceedance_warning(spark, data_dir)) == [
        (1, TRAINING_CUTOFF, True, None, 1.0)
    ]


def test_pm25_imputation_outperforms_global_ratio_without_label_leakage(
    spark, test_data, folder
):
    cutoff = queries.HOURLY_TRAINING_END
    readings_df = air_readings(
        read_table(spark, str(test_data / "sf0.01"), "air_current"), POLLUTANTS
    )
    readings_df = readings_df.where(
        (col("station_id") != 2) | (col("instant") >= cutoff)
    )
    estimates_df = estimate_fine_particles(readings_df, cutoff, f"{folder}/seen")
    errors = read_model_errors(spark, f"{folder}/seen")
    assert errors.scored > 1000 and errors.model_error <= 0.8 * errors.baseline_error
    assert estimates_df.where("station_id = 2 AND estimate > 0").count() > 0

    masked_df = readings_df.withColumn(
        "pm2_5", when(col("instant") < cutoff, col("pm2_5"))
    )
    masked_estimates_df = estimate_fine_particles(masked_df, cutoff, f"{folder}/hidden")
    assert_same_rows(
        collect_rows(masked_estimates_df.drop("actual")),
        collect_rows(estimates_df.drop("actual")),
    )


def test_estimates_cover_every_reading_of_edge_case_data(spark, awkward_data):
    estimates = collect_rows(queries.missing_pm25_estimate(spark, awkward_data))
    statement = f"""WITH {AIR_VIEWS} SELECT station_id, instant, pm10, if(pm2_5 > 0, pm2_5, NULL) FROM air_readings
        WHERE pm10 > 0 AND instant >= '2025-04-04'"""
    assert [row[:-1] for row in estimates] == collect_rows(
        run_sql(awkward_data, statement)
    )
    assert estimates and all(0 <= row[-1] < math.inf for row in estimates)


def test_weather_adjustment_matches_reference_ridge_fit(
    spark, awkward_tables, tmp_path
):
    constant_weather = dict.fromkeys(DAILY_WEATHER, 4.0)
    extra_rows = [
        {
            "row_id": -100 - n,
            "station_id": 500 + n // 3,
            "date": TRAINING_CUTOFF + timedelta(n),
            "pm2_5": n + 1.0,
            **constant_weather,
        }
        for n in range(4)
    ]
    data_dir = write_data_folder(
        tmp_path, daily_warehouse=awkward_tables["daily_warehouse"] + extra_rows
    )
    complete_pdf = (
        query_station_days(data_dir).query("pm2_5 > 0").dropna(subset=DAILY_WEATHER)
    )
    expected = []
    for _, station_pdf in complete_pdf.groupby("station_id"):
        design_matrix = np.column_stack(
            [np.ones(len(station_pdf)), station_pdf[list(DAILY_WEATHER)]]
        )
        coefficients = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(4)[1:]]),
            np.append(np.log(station_pdf["pm2_5"]), [0, 0, 0]),
        )[0]
        factors = np.exp(
            design_matrix @ coefficients - (design_matrix @ coefficients).mean()
        )
        expected += zip(
            station_pdf["station_id"],
            station_pdf["date"],
            station_pdf["pm2_5"],
            factors,
            station_pdf["pm2_5"] / factors,
        )
    assert_same_rows(
        collect_rows(queries.weather_adjusted_pollution(spark, data_dir)), expected
    )


def test_principal_components_are_eigenvectors_of_correlation_matrix(
    spark, awkward_data
):
    complete_pdf = query_station_days(awkward_data)[list(POLLUTANTS)].dropna()
    components_pdf = to_arrow_table(
        queries.pollutant_components(spark, awkward_data)
    ).to_pandas()
    eigenvectors = (
        components_pdf.pivot(index="pollutant", columns="component", values="loading")
        .loc[list(POLLUTANTS)]
        .to_numpy()
    )
    eigenvalues = (
        6 * components_pdf.groupby("component")["explained_share"].first().to_numpy()
    )
    assert set(components_pdf["days"]) == {len(complete_pdf)} and list(
        eigenvalues
    ) == sorted(eigenvalues, reverse=True)
    assert np.allclose(
        complete_pdf.corr().to_numpy() @ eigenvectors, eigenvectors * eigenvalues
    )
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(6))
    assert (eigenvectors.max(axis=0) == np.abs(eigenvectors).max(axis=0)).all()


def test_constant_pollutant_returns_no_components(spark, tmp_path):
    daily_rows = [
        {
            "date": TRAINING_CUTOFF + timedelta(n),
            **dict.fromkeys(POLLUTANTS, float(n)),
            "ozone": 0.1,
        }
        for n in range(9)
    ]
    assert (
        collect_rows(
            queries.pollutant_components(
                spark, write_data_folder(tmp_path, daily_warehouse=daily_rows)
            )
        )
        == []
    )


def test_models_handle_numeric_overflow(spark, tmp_path):
    extreme_values = [dict.fromkeys(POLLUTANTS, 1e308 / n) for n in range(1, 25)]
    daily_rows = [
        {"date": TRAINING_CUTOFF + timedelta(n), **values}
        for n, values in enumerate(extreme_values)
    ]
    readings = [
        {"time": f"{at(hour):%Y-%m-%dT%H:%M}", **values}
        for hour, values in enumerate(extreme_values)
    ]
    polls = [{"utc_offset_seconds": 0, "current": reading} for reading in readings]
    data_dir = write_data_folder(
        tmp_path, daily_warehouse=daily_rows, air_current=polls
    )
    assert collect_rows(queries.pollutant_components(spark, data_dir)) == []
    assert collect_rows(queries.station_type_clusters(spark, data_dir)) == []


def test_clustering_recovers_synthetic_station_types(spark, folder):
    rng = np.random.default_rng(1)
    cycles = {
        n: (1 + n) * (1 + 3 * (np.arange(24) // 6 == n % 4) + rng.uniform(0, 0.3, 24))
        for n in range(60)
    }
    rows = [
        (station_id, at(hour - 12), value)
        for station_id, cycle in cycles.items()
        for hour, value in enumerate(cycle)
    ]
    rows += [
        (0, at(0), -5.0),
        (1, at(0), None),
        *((99, at(hour), 1.0) for hour in range(23)),
    ]
    readings_df = create_small_df(
        spark,
        rows,
        "station_id bigint, local_time timestamp_ntz, nitrogen_dioxide double",
    )
    assignments = collect_rows(cluster_stations(readings_df, folder))
    profiles = np.array([cycle / cycle.mean() for cycle in cycles.values()])
    expected_distances = [
        np.linalg.norm(profiles[n] - profiles[n % 4 :: 4].mean(axis=0)) for n in cycles
    ]
    assert sorted(
        cluster
        for _, cluster in {
            (station_id % 4, cluster) for station_id, cluster, _ in assignments
        }
    ) == [0, 1, 2, 3]
    assert [distance for *_, distance in assignments] == pytest.approx(
        expected_distances
    )
    assert read_parquet_rows(spark, f"{folder}/centres", "stations") == [(15,)] * 4


def least_squares_levels(component_pdf):
    """Fit the log values of one connected component and return (date, station count, level) for each date."""
    station_dummies, date_dummies = (
        pd.get_dummies(component_pdf[name], dtype=float) for name in ("station", "date")
    )
    coefficients = np.linalg.lstsq(
        np.hstack([station_dummies, date_dummies]), component_pdf["logarithm"]
    )[0]
    station_effects, date_effects = np.split(coefficients, [station_dummies.shape[1]])
    levels = np.exp(date_effects + station_effects.mean())
    return [
        (day, int(date_dummies[day].sum()), level)
        for day, level in zip(date_dummies, levels)
    ]


def test_network_levels_match_reference_least_squares_fit(spark):
    rng = np.random.default_rng(2)
    zones = {
        station_id: ("A", "a", "", None)[station_id % 4] for station_id in range(60)
    }
    # Stations 40 and above report on a disjoint set of dates, creating a second connected component in each time zone.
    dates = {
        n: {
            date(2025 - n // 40, 1, 1) + timedelta(int(day_offset))
            for day_offset in rng.integers(n // 4, n // 4 + 9, 6)
        }
        for n in range(62)
    }
    rows = [
        (n, day, float(rng.choice([-1, 0, *rng.lognormal(n % 3, 1, 20)])))
        for n in dates
        for day in dates[n]
    ]
    valid_pdf = pd.DataFrame(
        [
            (zones[n], n, day, math.log(value))
            for n, day, value in rows
            if value > 0 and zones.get(n) is not None
        ],
        columns=["zone", "station", "date", "logarithm"],
    )
    expected = []
    for zone, zone_pdf in valid_pdf.groupby("zone"):
        edges = list(zip(zone_pdf["station"], zone_pdf["date"].map(date.toordinal)))
        for _, component_pdf in zone_pdf.groupby(
            zone_pdf["station"].map(
                min_node_by_component(set(zone_pdf["station"]), edges)
            )
        ):
            expected += [
                (zone, *level) for level in least_squares_levels(component_pdf)
            ]
    stations_df = table(
        spark,
        "stations",
        [{"station_id": n, "timezone": zone} for n, zone in zones.items()],
    )
    daily_df = create_small_df(
        spark, rows, "station_id bigint, date date, pm2_5 double"
    )
    assert_same_rows(
        collect_rows(fit_network_levels(daily_df, stations_df, block_stations=4)),
        expected,
    )


@pytest.mark.parametrize("name", discover_queries("models"))
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert (
        collect_rows(
            discover_queries("models")[name](spark, write_data_folder(tmp_path))
        )
        == []
    )
