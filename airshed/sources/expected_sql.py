"""DuckDB SQL fragments for computing the expected results of the queries.

The SQL is deliberately naive, using self-joins and all-pairs comparisons, so that the tests check each query against
an independent reference implementation. Instants are represented as timezone-naive UTC timestamps.
"""

from __future__ import annotations

from collections.abc import Iterable

from airshed.schemas import (
    AIR_MEASURES,
    DAILY_MEASURES,
    DAILY_WEATHER_FIELDS,
    FEED_POLLUTANTS,
    POLLUTANTS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def utc(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def strict_time(text: str, fmt: str = "%Y-%m-%dT%H:%M") -> str:
    """Return SQL that parses a timestamp, yielding NULL unless it round-trips to the same text."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} THEN {parsed} END"


def strict_date(text: str) -> str:
    return f"CAST({strict_time(text, '%Y-%m-%d')} AS DATE)"


def offset_time(text: str) -> str:
    sign = f"if(substr({text}, 20, 1) = '-', -1, 1)"
    minutes = f"{sign} * (60 * TRY_CAST(substr({text}, 21, 2) AS INT) + TRY_CAST(substr({text}, 24) AS INT))"
    offset = rf"""CASE WHEN substr({text}, 20) = 'Z' THEN 0
        WHEN regexp_full_match(substr({text}, 20), '[+-]([01]\d):[0-5]\d') THEN {minutes} END"""
    return f"({strict_time(f'left({text}, 19)', '%Y-%m-%dT%H:%M:%S')} - to_minutes({offset}))"


def json_object(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_text(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {document} ->> '$.{path}' END"


def json_number(value: str, data_type: str = "double") -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if data_type == "double" else "")
    return f"CASE WHEN json_type({value}) IN ({json_types}) THEN TRY_CAST({value} AS {data_type}) END"


def qualify_latest(keys: str, order_by: str = "doc_id DESC") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def unpivot_pollutants(table: str, names: Iterable[str] = POLLUTANTS) -> str:
    """Return a subquery that unpivots the table into one row per pollutant, adding `pollutant` and `value`."""
    return (
        "("
        + format_each(
            f"SELECT *, '{{0}}' AS pollutant, {{0}} AS value FROM {table}",
            names,
            " UNION ALL ",
        )
        + ")"
    )


def nearest_time_join(
    left: str, right: str, time_col: str, id_col: str = "doc_id"
) -> str:
    """Return a FROM clause that left-joins each row `a` to its station's row `w` nearest in time, within six hours."""
    return f"""FROM {left} a LEFT JOIN {right} w
        ON w.station_id = a.station_id AND abs(epoch(w.{time_col}) - epoch(a.{time_col})) <= 21600
        QUALIFY row_number() OVER (
            PARTITION BY a.{id_col}
            ORDER BY abs(epoch(w.{time_col}) - epoch(a.{time_col})), w.{time_col},
                if(w.{time_col} <= a.{time_col}, -w.{id_col}, w.{id_col})) = 1"""


def _usable_block_predicate(block: str, fields: Iterable[str]) -> str:
    same_length = f"coalesce(len({block}.{{0}}) = len({block}.time), true)"
    return f"({block}.time IS NOT NULL AND {format_each(same_length, fields, ' AND ')})"


AIR_USABLE = _usable_block_predicate("hourly", AIR_MEASURES)
WEATHER_USABLE = _usable_block_predicate("daily", DAILY_WEATHER_FIELDS.values())

_INSTANT = "local_time - to_seconds(if(utc_offset_seconds BETWEEN -64800 AND 64800, utc_offset_seconds, NULL))"

AIR_VIEWS = f"""
air_polls AS (
    SELECT DISTINCT doc_id, station_id, {utc("captured_at")} AS captured, utc_offset_seconds,
        {strict_time("current.time")} AS local_time, {_INSTANT} AS instant,
        {format_each(finite_or_null("current.{0}") + " AS {0}", POLLUTANTS)}, current.european_aqi
    FROM air_current),
timed_air AS (FROM air_polls WHERE local_time IS NOT NULL),
air_readings AS (FROM air_polls WHERE instant IS NOT NULL {qualify_latest("station_id, instant")}),
local_air AS (FROM timed_air {qualify_latest("station_id, local_time")}),
station_hours AS (FROM timed_air {qualify_latest("station_id, utc_offset_seconds, date_trunc('hour', local_time)")})"""

WEATHER_VIEWS = f"""
weather_polls AS (
    SELECT DISTINCT doc_id, station_id, utc_offset_seconds,
        {strict_time("current_weather.time")} AS local_time, {_INSTANT} AS instant,
        {format_each(finite_or_null("current_weather.{0}") + " AS {0}", ["temperature", "windspeed"])},
        current_weather.winddirection, current_weather.weathercode
    FROM weather_current),
timed_weather AS (FROM weather_polls WHERE local_time IS NOT NULL),
local_weather AS (FROM timed_weather {qualify_latest("station_id, local_time")})"""

FEED_VIEWS = f"""
feed_polls AS (
    SELECT doc_id, station_id, data, {offset_time("data.time.iso")} AS instant,
        TRY_CAST(left(data.time.iso, 10) AS DATE) AS date,
        {format_each(finite_or_null("data.iaqi['{0}'].v") + " AS {0}", FEED_POLLUTANTS)}
    FROM station_feed WHERE status = 'ok' AND instant IS NOT NULL {qualify_latest("doc_id")}),
feed_readings AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, instant) AS polls
    FROM feed_polls {qualify_latest("station_id, instant")}),
forecast_entries AS (
    SELECT doc_id, station_id, date, listed.key AS variable, unnest(listed.value) AS entry,
        CAST(generate_subscripts(listed.value, 1) - 1 AS INT) AS pos
    FROM (SELECT *, unnest(map_entries(data.forecast.daily)) AS listed FROM feed_polls)),
forecasts AS (
    SELECT doc_id, variable, pos, station_id, date AS issue_date, {strict_date("entry.day")} AS day,
        CAST(day - issue_date AS INT) AS lead_days,
        {format_each(finite_or_null("entry.{0}") + " AS {0}_value", ["avg", "min", "max"])}
    FROM forecast_entries)"""

AIR_HISTORY_VIEWS = f"""
air_hours AS (
    SELECT doc_id, pos, station_id, {strict_time("stated")} AS time,
        {format_each(finite_or_null("{0}") + " AS {0}", AIR_MEASURES)}
    FROM (
        SELECT doc_id, station_id, CAST(generate_subscripts(hourly.time, 1) - 1 AS INT) AS pos,
            unnest(hourly.time) AS stated, {format_each("unnest(hourly.{0}) AS {0}", AIR_MEASURES)}
        FROM air_history WHERE {AIR_USABLE})),
newest_hours AS (
    SELECT *, CAST(time AS DATE) AS date FROM air_hours WHERE time IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY station_id, CAST(time AS DATE))),
air_days AS (
    SELECT station_id, date, doc_id, count(*) AS hours, {format_each("avg({0}) AS {0}", AIR_MEASURES)}
    FROM newest_hours GROUP BY ALL)"""

WEATHER_HISTORY_VIEWS = f"""
weather_steps AS (
    SELECT doc_id, pos, station_id, {strict_date("stated")} AS date,
        {", ".join(f"{finite_or_null(field)} AS {name}" for name, field in DAILY_WEATHER_FIELDS.items())}
    FROM (
        SELECT doc_id, station_id, CAST(generate_subscripts(daily.time, 1) - 1 AS INT) AS pos,
            unnest(daily.time) AS stated, {format_each("unnest(daily.{0}) AS {0}", DAILY_WEATHER_FIELDS.values())}
        FROM weather_history WHERE {WEATHER_USABLE})),
weather_days AS (
    FROM weather_steps WHERE date IS NOT NULL {qualify_latest("station_id, date", "doc_id DESC, pos DESC")})"""

DAILY_VIEWS = f"""
loads AS (
    SELECT row_id, station_id, {utc("loaded_at")} AS loaded_at, date,
        {format_each(finite_or_null("{0}") + " AS {0}", DAILY_MEASURES)}
    FROM daily_warehouse),
station_days AS (FROM loads WHERE date IS NOT NULL {qualify_latest("station_id, date", "row_id DESC")})"""

REPLY_VIEW = f"""
replies AS (
    SELECT * REPLACE ({utc("captured_at")} AS captured_at), {json_object("payload")} AS document,
        coalesce(status < 400 AND document IS NOT NULL, false) AS is_accepted
    FROM api_replies)"""
