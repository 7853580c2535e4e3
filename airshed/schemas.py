"""Measure names and explicit schemas for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

# Key and measure columns of the daily table, in column order.
DAY_KEY = ["station_id", "date"]
POLLUTANTS = (
    "pm10",
    "pm2_5",
    "nitrogen_dioxide",
    "ozone",
    "sulphur_dioxide",
    "carbon_monoxide",
)
PARTICULATES = ("pm10", "pm2_5")
AIR_MEASURES = (*POLLUTANTS, "european_aqi")
DAILY_WEATHER = ("temp_max", "temp_min", "precipitation")
DAILY_MEASURES = (*AIR_MEASURES, *DAILY_WEATHER)

# Mappings from column name to API field name, for daily weather and snapshot air quality measures.
DAILY_WEATHER_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "temp_mean": "temperature_2m_mean",
    "windspeed_mean": "windspeed_10m_mean",
}
SNAPSHOT_AIR_FIELDS = {
    "pm25": "pm2_5",
    "pm10": "pm10",
    "co": "carbon_monoxide",
    "no2": "nitrogen_dioxide",
    "o3": "ozone",
    "so2": "sulphur_dioxide",
    "aqi_eu": "european_aqi",
}
SNAPSHOT_AIR = tuple(SNAPSHOT_AIR_FIELDS)
SNAPSHOT_WEATHER = ("temperature", "windspeed", "winddirection", "weathercode")
SNAPSHOT_MEASURES = (*SNAPSHOT_AIR, *SNAPSHOT_WEATHER)

# Pollutants in the station feed. These are AQI values and must never be mixed with concentrations.
FEED_POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")

# Daily limits in μg/m³, and upper bounds of the European AQI bands. Values above the last band are "extreme".
DAILY_LIMITS = {"pm10": 50.0, "pm2_5": 25.0}
INDEX_BANDS = {"good": 20, "fair": 40, "moderate": 60, "poor": 80, "very_poor": 100}

# Concentration breakpoints in μg/m³ for each pollutant, matching the upper bounds of the AQI bands.
INDEX_CONCENTRATIONS = {
    "pm2_5": (10, 20, 25, 50, 75),
    "pm10": (20, 40, 50, 100, 150),
    "nitrogen_dioxide": (40, 90, 120, 230, 340),
    "ozone": (50, 100, 130, 240, 380),
    "sulphur_dioxide": (100, 200, 350, 500, 750),
}

_INTEGER_MEASURES = ("aqi_eu", "winddirection", "weathercode")
SNAPSHOT_TYPES = {
    "timestamp": "timestamp",
    **{
        name: "bigint" if name in _INTEGER_MEASURES else "double"
        for name in SNAPSHOT_MEASURES
    },
}


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


SNAPSHOT_MEASURES_DDL = ", ".join(
    f"{name} {SNAPSHOT_TYPES[name]}" for name in SNAPSHOT_MEASURES
)
SNAPSHOT_DDL = f"timestamp timestamp, {SNAPSHOT_MEASURES_DDL}"
DAILY_MEASURES_DDL = columns_ddl(DAILY_MEASURES, "double")
DAILY_DDL = f"station_id bigint, date date, {DAILY_MEASURES_DDL}"

CURRENT_AIR_BLOCK = f"struct<time string, `interval` bigint, {columns_ddl(POLLUTANTS, 'double')}, european_aqi bigint>"
CURRENT_WEATHER_BLOCK = (
    "struct<time string, `interval` bigint, temperature double, windspeed double, winddirection bigint, "
    "is_day bigint, weathercode bigint>"
)
_HOURLY_BLOCK = (
    f"struct<time array<string>, {columns_ddl(AIR_MEASURES, 'array<double>')}>"
)
_DAILY_BLOCK = f"struct<time array<string>, {columns_ddl(DAILY_WEATHER_FIELDS.values(), 'array<double>')}>"
_FEED_BLOCK = """struct<
    aqi bigint,
    idx bigint,
    attributions array<struct<url string, name string, logo string>>,
    city struct<geo array<double>, name string, url string, location string>,
    dominentpol string,
    iaqi map<string, struct<v double>>,
    time struct<s string, tz string, v bigint, iso string>,
    forecast struct<daily map<string, array<struct<avg double, day string, max double, min double>>>>,
    debug struct<sync string>>"""

ENVELOPE_DDL = (
    "latitude double, longitude double, generationtime_ms double, utc_offset_seconds bigint, timezone string, "
    "timezone_abbreviation string, elevation double"
)
_DOCUMENT_DDL = "doc_id bigint, station_id bigint, captured_at timestamp"
_DOCUMENT_ENVELOPE_DDL = f"{_DOCUMENT_DDL}, {ENVELOPE_DDL}"

TABLE_SCHEMAS = {
    "stations": "station_id bigint, name string, latitude double, longitude double, timezone string",
    "api_replies": (
        "reply_id bigint, station_id bigint, source string, start_date date, end_date date, "
        "captured_at timestamp, status int, error string, payload string"
    ),
    "raw_files": "file_id bigint, station_id bigint, file_name string, modified_at timestamp, content string",
    "air_current": f"{_DOCUMENT_ENVELOPE_DDL}, current_units map<string, string>, current {CURRENT_AIR_BLOCK}",
    "weather_current": (
        f"{_DOCUMENT_ENVELOPE_DDL}, current_weather_units map<string, string>, current_weather {CURRENT_WEATHER_BLOCK}"
    ),
    "air_history": f"{_DOCUMENT_ENVELOPE_DDL}, hourly {_HOURLY_BLOCK}",
    "weather_history": f"{_DOCUMENT_ENVELOPE_DDL}, daily {_DAILY_BLOCK}",
    "station_feed": f"{_DOCUMENT_DDL}, status string, data {_FEED_BLOCK}",
    "clean_files": "file_id bigint, station_id bigint, file_name string, content string",
    "daily_warehouse": f"row_id bigint, station_id bigint, loaded_at timestamp, date date, {DAILY_MEASURES_DDL}",
}
