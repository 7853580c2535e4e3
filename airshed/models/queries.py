"""Queries that fit models on the tables in a data directory. Each call saves any artifacts to a new run folder."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.models import forecast
from airshed.models.calibration import calibrate_feed_index
from airshed.models.imputation import estimate_fine_particles
from airshed.models.network_index import fit_network_levels
from airshed.models.principal_components import compute_principal_components
from airshed.models.station_types import cluster_stations
from airshed.models.weather_adjustment import adjust_for_weather
from airshed.schemas import DAILY_WEATHER, POLLUTANTS
from airshed.sources.daily import read_station_days
from airshed.sources.polls import air_readings
from airshed.sources.tables import read_table, read_tables
from airshed.workspace import new_run_folder

DAILY_TRAINING_END = date(2025, 3, 15)
HOURLY_TRAINING_END = datetime(2025, 4, 4, tzinfo=UTC)


def next_day_pm_forecast(
    spark: SparkSession, data_dir: str, train_before: date = DAILY_TRAINING_END
) -> DataFrame:
    """Forecast next-day PM2.5 at each station, for the days after the training period.

    Returns the `predicted` and `actual` next-day values. Saves the model and reports its error alongside that of
    the persistence baseline, which assumes that tomorrow equals today.
    """
    station_days = read_station_days(spark, data_dir, forecast.FEATURE_COLUMNS)
    return forecast.forecast_fine_particles(
        station_days, train_before, new_run_folder(spark, "forecast")
    )


def exceedance_warning(
    spark: SparkSession, data_dir: str, train_before: date = DAILY_TRAINING_END
) -> DataFrame:
    """Predict the probability that each station exceeds the daily PM10 limit the next day, for public warnings.

    Probabilities let users trade off missed exceedances against false alarms. Saves the model and its error.
    """
    station_days = read_station_days(spark, data_dir, forecast.FEATURE_COLUMNS)
    return forecast.forecast_exceedance(
        station_days, train_before, new_run_folder(spark, "warning")
    )


def missing_pm25_estimate(
    spark: SparkSession, data_dir: str, train_before: datetime = HOURLY_TRAINING_END
) -> DataFrame:
    """Estimate PM2.5 from the other pollutants, for the readings after the training period.

    Use `estimate` to impute a missing value or sensor. The `actual` value is included for evaluation only and is
    never an input to the estimate.
    """
    readings = air_readings(read_table(spark, data_dir, "air_current"), POLLUTANTS)
    return estimate_fine_particles(
        readings, train_before, new_run_folder(spark, "estimate")
    )


def weather_adjusted_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise daily PM2.5 to each station's average weather.

    A wet month has low concentrations regardless of emissions. Dividing by the daily `weather_factor`, from a
    per-station regression, leaves the variation that the weather does not explain.
    """
    station_days = read_station_days(spark, data_dir, ["pm2_5", *DAILY_WEATHER])
    return adjust_for_weather(station_days, new_run_folder(spark, "adjustment"))


def feed_index_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calibration curve that converts the feed's PM2.5 index values to concentrations.

    Uses the timestamps that both providers observed, assuming only that the curve is monotonically non-decreasing.
    """
    return calibrate_feed_index(
        *read_tables(spark, data_dir, "station_feed", "air_current")
    )


def station_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four types by their daily nitrogen dioxide profile, so similar stations can be compared.

    Clustering uses the profile's shape, not its magnitude: roadside stations have two rush-hour peaks, rural ones
    none. A large `distance` indicates a poor fit to the assigned cluster.
    """
    readings = air_readings(
        read_table(spark, data_dir, "air_current"), ["nitrogen_dioxide"]
    )
    return cluster_stations(readings, new_run_folder(spark, "types"))


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six pollutants' daily means.

    Pollutants with similar loadings on the leading components are correlated and probably share a source.
    """
    return compute_principal_components(read_station_days(spark, data_dir, POLLUTANTS))


def network_pollution_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily PM2.5 level per time zone that is robust to stations joining or leaving.

    A simple mean drops when a high-pollution station goes offline, so each station's fixed effect is removed.
    """
    station_days = read_station_days(spark, data_dir, ["pm2_5"])
    return fit_network_levels(station_days, read_table(spark, data_dir, "stations"))
