"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.quality import agreement, fetches, plausibility, registry, sensors
from airshed.schemas import PARTICULATES, POLLUTANTS
from airshed.sources.daily import read_station_days
from airshed.sources.polls import air_readings, station_hours
from airshed.sources.tables import read_table, read_tables


def _load_document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.envelopes(
        *read_tables(spark, data_dir, "air_current", "weather_current")
    )


def failed_request_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that never received a valid response and need to be retried.

    Each row has the latest attempt and its failure `reason`. Timeouts and rate limits can be retried as is, while
    client errors require fixing the request first.
    """
    return fetches.find_failed_requests(read_table(spark, data_dir, "api_replies"))


def fetch_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API reliability per source and UTC day.

    The breakdown of `attempts` by failure type shows service health. The difference between `requests` and
    `answered` is the number of requests that still failed after retries.
    """
    return fetches.summarise_reliability_by_day(
        read_table(spark, data_dir, "api_replies")
    )


def station_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the station registry for invalid entries and mismatches with the reporting stations.

    Every request is built from the registry, so incorrect coordinates or time zones affect all of a station's data.
    Returns one row per station and problem.
    """
    return registry.audit_stations(
        read_table(spark, data_dir, "stations"),
        _load_document_metadata(spark, data_dir),
    )


def shared_grid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations that could share a single API request.

    The APIs return data for the nearest model grid point, so nearby stations get the same document. Fetching
    only each group's `fetch_station_id` saves quota.
    """
    return registry.group_by_grid_point(_load_document_metadata(spark, data_dir))


def unit_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that report an unusual unit for a variable, and when it was first and last seen.

    No job converts units, so concentrations in milligrams would be silently averaged with those in micrograms.
    """
    return registry.find_unit_mismatches(_load_document_metadata(spark, data_dir))


def daily_data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid hours per station, day and pollutant.

    Daily means are computed regardless of completeness. `sufficient` flags days with at least 18 valid hours.
    """
    return sensors.compute_data_capture(
        station_hours(read_table(spark, data_dir, "air_current"), POLLUTANTS)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more identical sensor readings, each at most an hour after the previous one.

    Real concentrations are never that stable, and missing-value checks do not catch a stuck sensor.
    """
    return sensors.find_stuck_runs(
        air_readings(read_table(spark, data_dir, "air_current"), POLLUTANTS)
    )


def sensor_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag isolated spikes that would distort a daily mean.

    A spike is over four times the median of the station's other values within three hours. At least three
    neighbouring readings are required.
    """
    return sensors.detect_spikes(
        air_readings(read_table(spark, data_dir, "air_current"), POLLUTANTS)
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours in hourly particulate series, for methods that need regular intervals.

    Interpolated rows are marked `filled`. Longer gaps are left unfilled because linear interpolation is unreliable.
    """
    return sensors.fill_gaps(
        air_readings(read_table(spark, data_dir, "air_current"), PARTICULATES)
    )


def implausible_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible values in the daily table, with one row per rule violation.

    Concentrations and precipitation cannot be negative, PM2.5 cannot exceed PM10, and the minimum temperature
    cannot exceed the maximum. These rows are well-formed, so they are not rejected at load time.
    """
    return plausibility.find_rule_violations(read_station_days(spark, data_dir))


def poll_history_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live polls with the history fetched later, per station and pollutant.

    Shows how reliable live values are before historical data confirms them.
    """
    return agreement.compare_polls_to_history(
        *read_tables(spark, data_dir, "air_current", "air_history")
    )


def history_revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a later fetch revised an hourly value, grouped by its age at the earlier fetch.

    The age at which revisions stop determines the lookback window for incremental loads and when a day is final.
    """
    return agreement.summarise_revisions_by_age(
        read_table(spark, data_dir, "air_history")
    )


def feed_air_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between the two providers' PM2.5 readings for each station.

    A low correlation suggests that one provider measures a different location or is faulty.
    """
    return agreement.correlate_feed_with_air(
        *read_tables(spark, data_dir, "station_feed", "air_current")
    )


def feed_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and mean absolute error of the station feed's forecasts, by pollutant and lead time.

    Shows how many days ahead the forecasts are accurate enough to publish.
    """
    return agreement.compute_forecast_errors(
        read_table(spark, data_dir, "station_feed")
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily table's particulate values with means recomputed from the hourly documents.

    Days marked `not_loaded` or `differs` (by more than 1 microgram per cubic metre) should be reloaded.
    """
    return agreement.reconcile_daily_table(
        *read_tables(spark, data_dir, "air_history", "daily_warehouse")
    )
