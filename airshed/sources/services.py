"""Request definitions for the remote services: sources, endpoints and the date ranges of a run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, greatest, last_day, least, lit, when

from airshed.functions.sphere import has_valid_coordinates

# A fetcher preserves every request row and column and appends the `REPLY_DDL` columns, all null if there is no reply.
Fetcher = Callable[[DataFrame], DataFrame]
REPLY_DDL = "reply_id bigint, status int, error string, payload string"


@dataclass(frozen=True)
class Endpoints:
    """Base URLs of the three services. The defaults are placeholders to override in a deployment."""

    air: str = "https://air.example/v1/air-quality"
    archive: str = "https://archive.example/v1/archive"
    forecast: str = "https://forecast.example/v1/forecast"


@dataclass(frozen=True)
class Source:
    """Request settings for one document type: its service, query variables and whether it takes a date range."""

    service: str
    variables: str
    timeout_seconds: int
    dated: bool = True


# Variable names as defined by the service APIs.
_AIR_VARIABLES = (
    "pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,ozone,sulphur_dioxide,european_aqi"
)
_DAY_VARIABLES = "temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,windspeed_10m_mean"
_HISTORY_VARIABLES = "temperature_2m_max,temperature_2m_min,precipitation_sum"

SOURCES = {
    "air": Source("air", f"current={_AIR_VARIABLES}", 30, dated=False),
    "weather": Source("forecast", "current_weather=true", 30, dated=False),
    "daily_air": Source("air", f"daily={_AIR_VARIABLES}", 30),
    "daily_weather": Source("archive", f"daily={_DAY_VARIABLES}", 30),
    "history_air": Source("air", f"hourly={_AIR_VARIABLES}", 60),
    "history_weather": Source("archive", f"daily={_HISTORY_VARIABLES}", 60),
}

# Sources for each run type, in fetch order.
CURRENT_SOURCES = ("air", "weather")
DAILY_SOURCES = ("daily_air", "daily_weather")
HISTORY_SOURCES = ("history_weather", "history_air")

BACKFILL_START = date(2024, 1, 1)
DEFAULT_ENDPOINTS = Endpoints()


def with_date_range(stations: DataFrame, start: date, end: date) -> DataFrame:
    """Add the same `start_date` and `end_date`, both inclusive, to every station."""
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}.")
    return stations.selectExpr(
        "*", f"DATE '{start}' AS start_date", f"DATE '{end}' AS end_date"
    )


def previous_day(stations: DataFrame, run_date: date) -> DataFrame:
    """Set every station's date range to the last complete day before `run_date`."""
    yesterday = run_date - timedelta(days=1)
    return with_date_range(stations, yesterday, yesterday)


def split_ranges_by_month(ranges: DataFrame) -> DataFrame:
    """Split each date range into calendar months to keep document size bounded."""
    months = expr(
        "explode(sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH))"
    )
    bounds = {
        "start_date": greatest("start_date", "month"),
        "end_date": least("end_date", last_day("month")),
    }
    return ranges.withColumn("month", months).withColumns(bounds).drop("month")


def build_requests(
    ranges: DataFrame, source: str, endpoints: Endpoints = DEFAULT_ENDPOINTS
) -> DataFrame:
    """Add `source`, `url` and `timeout_seconds` to stations with date ranges.

    Coordinates are rounded to four decimal places. `url` is null for stations without valid coordinates.
    """
    spec = SOURCES[source]
    date_params = (
        expr("concat('&start_date=', start_date, '&end_date=', end_date)")
        if spec.dated
        else lit("")
    )
    url = concat(
        lit(getattr(endpoints, spec.service)),
        expr("concat('?latitude=', try_cast(latitude AS DECIMAL(7, 4)))"),
        expr("concat('&longitude=', try_cast(longitude AS DECIMAL(7, 4)))"),
        date_params,
        lit(f"&{spec.variables}&timezone="),
        expr("url_encode(coalesce(timezone, 'GMT'))"),
    )
    return ranges.withColumns(
        {
            "source": lit(source),
            "url": when(has_valid_coordinates(), url),
            "timeout_seconds": lit(spec.timeout_seconds),
        }
    )
