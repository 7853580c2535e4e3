"""DuckDB SQL for the expected contents of each streaming table once all input is processed, used by the tests."""

from airshed.plans.expected_sql import (
    RAW_VIEWS,
    RECORD_VIEWS,
    SNAPSHOT_AIR_COLUMNS,
    current_document_views,
)
from airshed.schemas import (
    AIR_MEASURES,
    DAILY_MEASURES,
    SNAPSHOT_MEASURES,
    SNAPSHOT_WEATHER,
)
from airshed.sources.expected_sql import (
    AIR_HISTORY_VIEWS,
    AIR_VIEWS,
    WEATHER_HISTORY_VIEWS,
    WEATHER_VIEWS,
    format_each,
    qualify_latest,
    nearest_time_join,
    utc,
)

_WEATHER = ", ".join(SNAPSHOT_WEATHER)
_LAST_POLL = qualify_latest("station_id, utc_offset_seconds, local_time")

STREAM_AIR_INGEST_SQL = f"""WITH {AIR_VIEWS}
SELECT doc_id, station_id, instant,
    CAST(floor((epoch_us(captured) - epoch_us(instant)) / 1000000) AS BIGINT) AS delay_seconds,
    CASE WHEN instant IS NULL THEN 'bad_time' WHEN delay_seconds < 0 THEN 'future'
        WHEN delay_seconds > 21600 THEN 'late' ELSE 'on_time' END AS route,
    pm2_5 AS pm25, pm10, european_aqi AS aqi_eu
FROM air_polls"""

STREAM_INCREMENTAL_ETL_SQL = f"""WITH {RAW_VIEWS}, {current_document_views("files")}
SELECT a.id AS file_id, a.station_id, w.id AS weather_file_id, a.time AS timestamp, {SNAPSHOT_AIR_COLUMNS},
    {_WEATHER}
{nearest_time_join("air", "weather", "time", "id")}"""

STREAM_SNAPSHOT_UPSERT_SQL = f"""WITH {RECORD_VIEWS}
SELECT station_id, timestamp, file_id, count(*) OVER (PARTITION BY station_id, timestamp) AS copies,
    {", ".join(SNAPSHOT_MEASURES)}
FROM typed_records WHERE timestamp IS NOT NULL AND NOT list_contains(json_keys(record), 'city')
{qualify_latest("station_id, timestamp", "file_id DESC, record_no DESC")}"""

STREAM_HISTORY_UPSERT_SQL = f"""WITH {AIR_HISTORY_VIEWS}, {WEATHER_HISTORY_VIEWS}
SELECT station_id, date, a.doc_id AS air_doc_id, w.doc_id AS weather_doc_id, {", ".join(DAILY_MEASURES)}
FROM air_days a FULL JOIN weather_days w USING (station_id, date)"""

STREAM_LATEST_CONDITIONS_SQL = f"""WITH {AIR_VIEWS}, {WEATHER_VIEWS}
SELECT a.station_id, a.doc_id AS air_doc_id, w.doc_id AS weather_doc_id, a.local_time AS timestamp,
    {SNAPSHOT_AIR_COLUMNS}, {_WEATHER}
FROM (FROM timed_air {qualify_latest("station_id", "local_time DESC, doc_id DESC")}) a
LEFT JOIN (FROM timed_weather {qualify_latest("station_id", "local_time DESC, doc_id DESC")}) w
    ON w.station_id = a.station_id AND abs(epoch(w.local_time - a.local_time)) <= 21600"""

STREAM_DAILY_AIR_WEATHER_SQL = f"""WITH {AIR_VIEWS}, {WEATHER_VIEWS}
SELECT station_id, date, air_readings, weather_readings, {", ".join(AIR_MEASURES)}, temp_max, temp_min
FROM (
    SELECT station_id, CAST(local_time AS DATE) AS date, count(*) AS air_readings,
        {format_each("avg({0}) AS {0}", AIR_MEASURES)}
    FROM (FROM timed_air {_LAST_POLL}) GROUP BY ALL)
JOIN (
    SELECT station_id, CAST(local_time AS DATE) AS date, count(*) AS weather_readings,
        max(temperature) AS temp_max, min(temperature) AS temp_min
    FROM (FROM timed_weather {_LAST_POLL}) GROUP BY ALL)
USING (station_id, date)"""

STREAM_ROLLING_PARTICULATES_SQL = f"""WITH {AIR_VIEWS}
SELECT station_id, date_trunc('hour', instant) + to_hours(ahead) AS window_end, count(*) AS readings,
    avg(pm10) AS pm10, avg(pm2_5) AS pm2_5
FROM air_readings, range(1, 25) hours(ahead) GROUP BY ALL HAVING count(*) >= 18"""

STREAM_POLLUTION_ALERTS_SQL = f"""WITH {AIR_VIEWS},
followed AS (
    SELECT *, min(instant) FILTER (european_aqi <= 40) OVER (PARTITION BY station_id ORDER BY instant DESC)
        AS closed_at
    FROM air_readings WHERE european_aqi IS NOT NULL),
stretches AS (
    SELECT *, min(instant) FILTER (european_aqi > 60) OVER (PARTITION BY station_id, closed_at) AS opened_at
    FROM followed)
SELECT station_id, opened_at, closed_at, count(*) AS readings, max(european_aqi) AS peak_aqi
FROM stretches WHERE instant >= opened_at AND european_aqi > 40 GROUP BY ALL"""

STREAM_STATION_OUTAGES_SQL = f"""
WITH beats AS (
    SELECT 'air' AS source, station_id, {utc("captured_at")} AS silent_since FROM air_current
    UNION SELECT 'weather', station_id, {utc("captured_at")} FROM weather_current),
gaps AS (
    SELECT *, lead(silent_since) OVER (PARTITION BY source, station_id ORDER BY silent_since) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(silent_since) OVER ())) - epoch_us(silent_since) AS micros
    FROM beats)
SELECT source, station_id, silent_since, resumed_at, micros // 1000000 AS silent_seconds
FROM gaps WHERE micros > 43200000000"""
