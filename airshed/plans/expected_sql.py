"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from __future__ import annotations

from airshed.schemas import (
    AIR_MEASURES,
    DAILY_MEASURES,
    DAILY_WEATHER,
    DAILY_WEATHER_FIELDS,
    FEED_POLLUTANTS,
    SNAPSHOT_AIR_FIELDS,
    SNAPSHOT_MEASURES,
    SNAPSHOT_TYPES,
    SNAPSHOT_WEATHER,
)
from airshed.sources.expected_sql import (
    AIR_HISTORY_VIEWS,
    AIR_USABLE,
    AIR_VIEWS,
    DAILY_VIEWS,
    FEED_VIEWS,
    REPLY_VIEW,
    WEATHER_HISTORY_VIEWS,
    WEATHER_USABLE,
    WEATHER_VIEWS,
    format_each,
    json_number,
    json_object,
    json_text,
    qualify_latest,
    nearest_time_join,
    offset_time,
    strict_date,
    strict_time,
    utc,
)

_DAILY_COLUMNS = ", ".join(DAILY_MEASURES)
_AIR_COLUMNS = ", ".join(AIR_MEASURES)
_WEATHER_FIELDS = {name: DAILY_WEATHER_FIELDS[name] for name in DAILY_WEATHER}
_AIR_VARIABLES = (
    "pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,ozone,sulphur_dioxide,european_aqi"
)
_VERDICT_EXPR = """CASE WHEN is_accepted THEN 'accepted' WHEN status < 400 THEN 'bad_json'
    WHEN reply_id IS NULL THEN 'no_reply' WHEN status IS NULL THEN 'timeout'
    WHEN status = 429 THEN 'rate_limited' WHEN status < 500 THEN 'client_error' ELSE 'server_error' END AS verdict"""
_HISTORY_REQUESTS = (
    ("history_air", f"hourly={_AIR_VARIABLES}"),
    (
        "history_weather",
        "daily=temperature_2m_max,temperature_2m_min,precipitation_sum",
    ),
    60,
)

SNAPSHOT_AIR_COLUMNS = ", ".join(
    f"a.{field} AS {name}" for name, field in SNAPSHOT_AIR_FIELDS.items()
)


def current_document_views(documents: str) -> str:
    """Build `air` and `weather` CTEs from the rows of `documents` (`id`, `source`, `document`) with a valid time."""
    air_columns = ", ".join(
        json_number(f"document -> '$.current.{field}'", SNAPSHOT_TYPES[name])
        + f" AS {field}"
        for name, field in SNAPSHOT_AIR_FIELDS.items()
    )
    weather_columns = ", ".join(
        json_number(f"document -> '$.current_weather.{name}'", SNAPSHOT_TYPES[name])
        + f" AS {name}"
        for name in SNAPSHOT_WEATHER
    )
    return f"""
    air AS (
        SELECT *, {strict_time(json_text("document", "current.time"))} AS time, {air_columns}
        FROM {documents} WHERE source = 'air' AND time IS NOT NULL),
    weather AS (
        SELECT *, {strict_time(json_text("document", "current_weather.time"))} AS time, {weather_columns}
        FROM {documents} WHERE source = 'weather' AND time IS NOT NULL)"""


def _weather_within_tolerance_sql(
    time_diff_expr: str = "epoch(w.time) - epoch(a.time)",
) -> str:
    return format_each(
        f"if(abs({time_diff_expr}) <= 21600, w.{{0}}, NULL) AS {{0}}", SNAPSHOT_WEATHER
    )


def _unnest_series_sql(
    documents: str, source: str, block: str, fields: dict[str, str]
) -> str:
    length_expr = f"json_array_length(document, '$.{block}.time')"
    length_check = (
        f"(json_type(document, '$.{block}.{{0}}') IS DISTINCT FROM 'ARRAY' "
        f"OR json_array_length(document, '$.{block}.{{0}}') = {length_expr})"
    )
    return f"""
        SELECT station_id, stated, {", ".join(f"{json_number(field)} AS {name}" for name, field in fields.items())}
        FROM (
            SELECT station_id, unnest(document ->> '$.{block}.time[*]') AS stated,
                {format_each(f"unnest(document -> '$.{block}.{{0}}[*]') AS {{0}}", fields.values())}
            FROM {documents} WHERE source = '{source}' AND {format_each(length_check, fields.values(), " AND ")})"""


def _daily_history_sql(documents: str) -> str:
    return f"""
    SELECT station_id, date, {_DAILY_COLUMNS}
    FROM (
        SELECT station_id, CAST({strict_time("stated")} AS DATE) AS date, {format_each("avg({0}) AS {0}", AIR_MEASURES)}
        FROM ({_unnest_series_sql(documents, "history_air", "hourly", dict(zip(AIR_MEASURES, AIR_MEASURES)))}) GROUP BY ALL)
    JOIN (
        SELECT *, {strict_date("stated")} AS date
        FROM ({_unnest_series_sql(documents, "history_weather", "daily", _WEATHER_FIELDS)}))
    USING (station_id, date)"""


def _request_plan_sql(
    ranges_sql: str, air: tuple[str, str], weather: tuple[str, str], timeout: int
) -> str:
    return f"""
    SELECT station_id, source, start_date, end_date,
        printf('%s?latitude=%.4f&longitude=%.4f&start_date=%s&end_date=%s&%s&timezone=%s',
            base, latitude, longitude, CAST(start_date AS TEXT), CAST(end_date AS TEXT), asked,
            replace(url_encode(coalesce(timezone, 'GMT')), '%20', '+')) AS url,
        {timeout} AS timeout_seconds
    FROM stations JOIN ({ranges_sql}) USING (station_id), (VALUES
        ('{air[0]}', 'https://air.example/v1/air-quality', '{air[1]}'),
        ('{weather[0]}', 'https://archive.example/v1/archive', '{weather[1]}')) services(source, base, asked)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"""


def _latest_replies_sql(start: str, end: str) -> str:
    return f"""{REPLY_VIEW}, answers AS (
        FROM replies SEMI JOIN stations USING (station_id) WHERE start_date = '{start}' AND end_date = '{end}'
        {qualify_latest("station_id, source", "reply_id DESC")})"""


def _extraction_sql(
    first_source: str, second_source: str, start: str, end: str, stamp: str
) -> str:
    return f"""WITH {_latest_replies_sql(start, end)},
    requests AS (
        SELECT station_id, source, source = '{second_source}' AND station_id NOT IN (
            SELECT station_id FROM answers WHERE source = '{first_source}' AND is_accepted) AS skipped
        FROM stations, (VALUES ('{first_source}'), ('{second_source}')) sources(source)),
    outcomes AS (
        SELECT r.station_id, r.source, reply_id, status,
            CASE WHEN skipped THEN 'skipped' WHEN reply_id IS NULL THEN 'no_reply'
                WHEN status IS NULL OR status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'bad_json' ELSE 'archived' END AS outcome,
            if(is_accepted, printf('raw/%s/%s_{stamp}.json', r.source, r.source), NULL) AS object_key,
            if(is_accepted, payload, NULL) AS archived
        FROM requests r LEFT JOIN answers a
            ON a.station_id = r.station_id AND a.source = r.source AND NOT skipped)"""


def _answered(requests_sql: str, source: str) -> str:
    return f"""WITH {REPLY_VIEW},
    answers AS (FROM replies {qualify_latest("station_id, source, start_date, end_date", "reply_id DESC")})
    SELECT r.*, reply_id, status, error, payload, {_VERDICT_EXPR}
    FROM ({requests_sql}) r LEFT JOIN answers USING (station_id, source, start_date, end_date)
    WHERE source = '{source}'"""


RAW_VIEWS = f"""
files AS (
    SELECT file_id AS id, station_id, file_name, modified_at, content, {json_object("content")} AS document,
        nullif(regexp_extract(file_name, '(?s)^(air|weather|feed|history_air|history_weather)_.*[.]json$', 1), '')
            AS source,
        {strict_time("file_name[length(source) + 2:-6]", "%Y-%m-%d_%H-%M")} AS stamp
    FROM raw_files),
newest_files AS (
    FROM files WHERE source IS NOT NULL {qualify_latest("station_id, source", "file_name DESC, id DESC")})"""

_RECORD_MEASURES = ", ".join(
    json_number(f"record -> '$.{name}'", SNAPSHOT_TYPES[name]) + f" AS {name}"
    for name in SNAPSHOT_MEASURES
)
RECORD_VIEWS = rf"""
record_lists AS (
    SELECT file_id, station_id,
        CASE WHEN regexp_matches(content, '^\s*\[') THEN CAST(TRY_CAST(content AS JSON) -> '$[*]' AS TEXT[])
            ELSE list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '\S')) END AS texts
    FROM clean_files),
records AS (
    SELECT file_id, station_id, record_no, {json_object("text")} AS record
    FROM (SELECT *, unnest(texts) AS text, CAST(generate_subscripts(texts, 1) - 1 AS INT) AS record_no
        FROM record_lists)
    WHERE record IS NOT NULL),
record_fields AS (
    SELECT file_id, record_no, found.key AS field, found.type AS kind, found.id AS place
    FROM records, json_each(record) found),
typed_records AS (
    SELECT *, {strict_time(json_text("record", "timestamp"), "%Y-%m-%dT%H:%M:%S.%gZ")} AS timestamp,
        {_RECORD_MEASURES}
    FROM records)"""

_CURRENT_REPLY_VIEWS = f"""{REPLY_VIEW},
answers AS (
    SELECT *, reply_id AS id FROM replies SEMI JOIN stations USING (station_id)
    {qualify_latest("station_id, source, start_date", "reply_id DESC")}),
accepted AS (FROM answers WHERE is_accepted), {current_document_views("accepted")}"""

DAILY_REQUEST_PLAN_SQL = _request_plan_sql(
    "SELECT station_id, DATE '2025-04-07' AS start_date, DATE '2025-04-07' AS end_date FROM stations",
    ("daily_air", f"daily={_AIR_VARIABLES}"),
    (
        "daily_weather",
        "daily=temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,windspeed_10m_mean",
    ),
    30,
)

BACKFILL_REQUEST_PLAN_SQL = _request_plan_sql(
    """SELECT station_id, CAST(min(day) AS DATE) AS start_date, CAST(max(day) AS DATE) AS end_date
    FROM stations, generate_series(DATE '2024-01-01', DATE '2025-04-08', INTERVAL 1 DAY) days(day)
    GROUP BY station_id, year(day), month(day)""",
    *_HISTORY_REQUESTS,
)

_BACKFILL_REQUESTS_SQL = _request_plan_sql(
    "SELECT station_id, DATE '2024-01-01' AS start_date, DATE '2024-01-04' AS end_date FROM stations",
    *_HISTORY_REQUESTS,
)
SOURCE_AIR_DAILY_SQL = _answered(DAILY_REQUEST_PLAN_SQL, "daily_air")
SOURCE_WEATHER_DAILY_SQL = _answered(DAILY_REQUEST_PLAN_SQL, "daily_weather")
SOURCE_WEATHER_HISTORY_SQL = _answered(_BACKFILL_REQUESTS_SQL, "history_weather")
SOURCE_AIR_HISTORY_SQL = _answered(_BACKFILL_REQUESTS_SQL, "history_air")

FILTER_FETCH_STATUS_SQL = f"""WITH {REPLY_VIEW}
SELECT reply_id, station_id, source, start_date, end_date, captured_at, status, error, {_VERDICT_EXPR} FROM replies"""

FILTER_SOURCE_FILES_SQL = f"""WITH {RAW_VIEWS}
SELECT id AS file_id, station_id, file_name, {utc("modified_at")} AS modified_at, source, stamp
FROM files WHERE source IS NOT NULL"""

SCAN_JSON_DOCUMENTS_SQL = f"""WITH {RAW_VIEWS}
SELECT id AS file_id, station_id, source, file_name, document IS NOT NULL AS readable,
    {format_each(json_number("document -> '{0}'") + " AS {0}", ["latitude", "longitude", "generationtime_ms"])},
    {json_number("document -> 'utc_offset_seconds'", "bigint")} AS utc_offset_seconds,
    document ->> 'timezone' AS timezone, document ->> 'timezone_abbreviation' AS timezone_abbreviation,
    {json_number("document -> 'elevation'")} AS elevation
FROM files WHERE source != 'feed'"""

EXTRACT_DAILY_ARCHIVE_SQL = f"""
{_extraction_sql("daily_air", "daily_weather", "2025-04-07", "2025-04-07", "2025-04-08_06-00")}
SELECT station_id, source, outcome, reply_id, status, object_key, strlen(archived) AS payload_bytes
FROM outcomes"""

EXTRACT_HISTORY_ARCHIVE_SQL = f"""
{_extraction_sql("history_weather", "history_air", "2024-01-01", "2024-01-04", "2024-01-04_06-00")}
SELECT station_id, source, outcome, reply_id, object_key,
    if(json_type(times) = 'ARRAY', CAST(json_array_length(times) AS INT), NULL) AS time_steps
FROM (SELECT *, archived -> if(source = 'history_air', '$.hourly.time', '$.daily.time') AS times FROM outcomes)"""

RAW_ARCHIVE_ALL_REPLIES_SQL = f"""WITH {REPLY_VIEW}
SELECT station_id, printf('raw/%s/%s_%s.json', source, source, stamp) AS object_key, source, stamp,
    max(reply_id) AS reply_id, count(*) AS writes, sha256(arg_max(payload, reply_id)) AS sha256
FROM (SELECT *, strftime(captured_at, '%Y-%m-%d_%H-%M') AS stamp FROM replies WHERE is_accepted)
GROUP BY station_id, source, stamp"""

SNAPSHOT_FROM_RAW_FILES_SQL = f"""WITH {RAW_VIEWS}, {current_document_views("newest_files")}
SELECT station_id, a.time AS timestamp, {SNAPSHOT_AIR_COLUMNS}, {_weather_within_tolerance_sql()}
FROM air a JOIN weather w USING (station_id)"""

_WEATHER_OFFSET = json_number("w.document -> '$.utc_offset_seconds'", "bigint")
FEED_SNAPSHOT_FROM_RAW_FILES_SQL = f"""WITH {RAW_VIEWS}, {current_document_views("newest_files")},
feed AS (
    SELECT *, {offset_time("iso")} AS time
    FROM (SELECT *, {json_text("document", "data.time.iso")} AS iso FROM newest_files)
    WHERE source = 'feed' AND {json_text("document", "status")} = 'ok' AND time IS NOT NULL)
SELECT station_id, {json_text("a.document", "data.city.name")} AS city, a.time AS timestamp,
    {json_number("a.document -> '$.data.aqi'", "bigint")} AS aqi,
    {format_each(json_number("a.document -> '$.data.iaqi.{0}.v'") + " AS {0}", FEED_POLLUTANTS)},
    {_weather_within_tolerance_sql(f"epoch(w.time) - coalesce({_WEATHER_OFFSET}, 0) - epoch(a.time)")}
FROM feed a JOIN weather w USING (station_id)"""

DAILY_HISTORY_FROM_RAW_FILES_SQL = (
    f"WITH {RAW_VIEWS} {_daily_history_sql('newest_files')}"
)

BACKFILL_TO_DAILY_TABLE_SQL = f"""WITH {_latest_replies_sql("2024-01-01", "2024-01-04")}
{_daily_history_sql("(FROM answers WHERE is_accepted)")}"""

FULL_ETL_RUN_SQL = f"""WITH {_CURRENT_REPLY_VIEWS},
fetched AS (
    SELECT station_id FROM accepted WHERE start_date = '2025-04-08' AND source IN ('air', 'weather')
    GROUP BY ALL HAVING count(*) = 2),
loaded AS (
    SELECT station_id, a.time AS timestamp, {SNAPSHOT_AIR_COLUMNS}, {_weather_within_tolerance_sql()}
    FROM air a JOIN weather w USING (station_id, start_date) WHERE start_date = '2025-04-08')
SELECT station_id,
    CASE WHEN station_id NOT IN (FROM fetched) THEN 'fetch_failed'
        WHEN timestamp IS NULL THEN 'bad_time' ELSE 'loaded' END AS outcome,
    {", ".join(SNAPSHOT_TYPES)}
FROM stations LEFT JOIN loaded USING (station_id)"""

ETL_CATCH_UP_AFTER_STOP_SQL = f"""WITH {_CURRENT_REPLY_VIEWS}
SELECT start_date AS run_date, station_id, a.id AS air_reply_id, w.id AS weather_reply_id, a.time AS timestamp,
    pm2_5 AS pm25, pm10, if(abs(epoch(w.time) - epoch(a.time)) <= 21600, temperature, NULL) AS temperature
FROM air a JOIN weather w USING (station_id, start_date)
WHERE start_date BETWEEN '2025-04-06' AND '2025-04-08'"""

LATEST_FILE_PER_SOURCE_SQL = f"""WITH {RAW_VIEWS}
SELECT station_id, source, writes, names, id AS file_id, file_name, stamp
FROM newest_files JOIN (
    SELECT station_id, source, count(*) AS writes, count(DISTINCT file_name) AS names FROM files GROUP BY ALL)
USING (station_id, source)"""

MISSING_OR_STALE_SOURCES_SQL = f"""WITH {RAW_VIEWS},
needed AS (SELECT station_id, unnest(['air', 'weather', 'history_air', 'history_weather']) AS source FROM stations),
ages AS (
    SELECT station_id, source, max(stamp) AS latest_stamp,
        date_diff('minute', max(stamp), TIMESTAMP '2025-04-08 06:00:00') AS age_minutes
    FROM needed LEFT JOIN files USING (station_id, source) GROUP BY ALL)
SELECT station_id, source, if(latest_stamp IS NULL, 'missing', 'stale') AS problem, latest_stamp, age_minutes
FROM ages WHERE latest_stamp IS NULL OR (source IN ('air', 'weather') AND age_minutes > 1440)"""

RAW_DOCUMENT_VALIDATION_SQL = f"""WITH {RAW_VIEWS},
blocks AS (
    SELECT *, document -> CASE source WHEN 'air' THEN 'current' WHEN 'weather' THEN 'current_weather'
        WHEN 'feed' THEN 'data' WHEN 'history_air' THEN 'hourly' ELSE 'daily' END AS block
    FROM files),
times AS (
    SELECT id, source, unnest(CASE WHEN source LIKE 'history%' THEN block ->> '$.time[*]'
        WHEN source = 'feed' THEN [block ->> '$.time.iso'] ELSE [block ->> '$.time'] END) AS stated
    FROM blocks),
bad_times AS (
    SELECT id FROM times
    WHERE CASE source WHEN 'feed' THEN {offset_time("stated")} WHEN 'history_weather' THEN {strict_date("stated")}
        ELSE {strict_time("stated")} END IS NULL),
unequal AS (
    SELECT id FROM (SELECT *, unnest(block -> '$.*') AS member FROM blocks)
    WHERE json_type(member) = 'ARRAY' AND json_array_length(member) != json_array_length(block, '$.time'))
SELECT id AS file_id, station_id, source,
    CASE WHEN source IS NULL THEN 'stray' WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(block) IS DISTINCT FROM 'OBJECT' THEN 'no_block'
        WHEN source LIKE 'history%'
            AND (json_type(block, '$.time') IS DISTINCT FROM 'ARRAY' OR id IN (FROM unequal)) THEN 'ragged'
        WHEN id IN (FROM bad_times) THEN 'bad_time' ELSE 'ok' END AS verdict
FROM blocks"""

AIR_READINGS_TABLE_SQL = f"""WITH {AIR_VIEWS}
SELECT doc_id, station_id, local_time, local_time AS timestamp, instant AS true_utc, {SNAPSHOT_AIR_COLUMNS}
FROM air_polls a"""

WEATHER_READINGS_TABLE_SQL = f"""WITH {WEATHER_VIEWS}
SELECT station_id, instant, local_time, doc_id, {", ".join(SNAPSHOT_WEATHER)},
    count(*) OVER (PARTITION BY station_id, instant) AS polls
FROM weather_polls WHERE instant IS NOT NULL {qualify_latest("station_id, instant")}"""

FEED_READINGS_TABLE_SQL = f"""WITH {FEED_VIEWS}
SELECT station_id, instant AS timestamp, doc_id, polls, data.city.name AS city,
    data.dominentpol AS dominant_pollutant, data.aqi, {", ".join(FEED_POLLUTANTS)}
FROM feed_readings"""

FEED_FORECAST_UNNEST_SQL = f"WITH {FEED_VIEWS} FROM forecasts"

AIR_HOURLY_UNNEST_SQL = f"WITH {AIR_HISTORY_VIEWS} FROM air_hours"

WEATHER_DAILY_UNNEST_SQL = f"WITH {WEATHER_HISTORY_VIEWS} FROM weather_steps"

AIR_DAILY_MEANS_SQL = f"WITH {AIR_HISTORY_VIEWS} FROM air_days"

HISTORY_STAGE_COUNTS_SQL = f"""WITH {AIR_HISTORY_VIEWS}, {WEATHER_HISTORY_VIEWS},
documents AS (
    SELECT station_id, count(*) FILTER (NOT usable) AS unusable_docs
    FROM (SELECT station_id, {AIR_USABLE} AS usable FROM air_history
        UNION ALL SELECT station_id, {WEATHER_USABLE} FROM weather_history)
    GROUP BY ALL),
days AS (
    SELECT station_id, a.date AS air, w.date AS weather, if(a.date = w.date, a.date, NULL) AS joined
    FROM air_days a FULL JOIN weather_days w USING (station_id, date))
SELECT station_id, count(air) AS air_days, count(weather) AS weather_days, count(joined) AS joined_days,
    count(air) - count(joined) AS air_only_days, count(weather) - count(joined) AS weather_only_days,
    min(joined) AS first_joined, max(joined) AS last_joined, unusable_docs
FROM documents LEFT JOIN days USING (station_id) GROUP BY ALL"""

DAILY_HISTORY_ALL_DOCUMENTS_SQL = f"""WITH {AIR_HISTORY_VIEWS}, {WEATHER_HISTORY_VIEWS}
SELECT station_id, date, a.doc_id AS air_doc_id, w.doc_id AS weather_doc_id, {_DAILY_COLUMNS}
FROM air_days a JOIN weather_days w USING (station_id, date)"""

HOURLY_AIR_MERGE_SQL = f"""WITH {AIR_HISTORY_VIEWS}, {AIR_VIEWS},
fetched AS (
    FROM air_hours WHERE time IS NOT NULL QUALIFY doc_id = max(doc_id) OVER (PARTITION BY station_id, time)),
polled AS (
    SELECT *, local_time AS time FROM timed_air {qualify_latest("station_id, local_time, utc_offset_seconds")})
SELECT station_id, time, CAST(row_number() OVER (PARTITION BY station_id, time ORDER BY pos) AS INT) AS occurrence,
    'history' AS origin, doc_id, {_AIR_COLUMNS}
FROM fetched
UNION ALL
SELECT station_id, time,
    CAST(row_number() OVER (PARTITION BY station_id, time ORDER BY utc_offset_seconds DESC NULLS LAST) AS INT),
    'poll', doc_id, {_AIR_COLUMNS}
FROM polled ANTI JOIN fetched USING (station_id, time)"""

NEAREST_WEATHER_JOIN_SQL = f"""WITH {AIR_VIEWS}, {WEATHER_VIEWS}
SELECT a.doc_id, a.station_id, w.doc_id AS weather_doc_id, a.local_time AS timestamp, {SNAPSHOT_AIR_COLUMNS},
    {", ".join(SNAPSHOT_WEATHER)}
{nearest_time_join("timed_air", "timed_weather", "local_time")}"""

SORT_BY_TIMESTAMP_SQL = (
    f"FROM ({NEAREST_WEATHER_JOIN_SQL}) ORDER BY timestamp, station_id, doc_id"
)

WEATHER_BEFORE_AND_AFTER_SQL = f"""WITH {AIR_VIEWS}, {WEATHER_VIEWS},
pairs AS (
    SELECT a.doc_id, w.doc_id AS weather_id, temperature,
        CAST(date_diff('minute', a.local_time, w.local_time) AS INT) AS ahead
    FROM timed_air a JOIN timed_weather w USING (station_id) WHERE abs(ahead) <= 360),
earlier AS (FROM pairs WHERE ahead <= 0 {qualify_latest("doc_id", "ahead DESC, weather_id DESC")}),
later AS (FROM pairs WHERE ahead >= 0 {qualify_latest("doc_id", "ahead, weather_id")})
SELECT doc_id, station_id, local_time AS timestamp, e.weather_id AS before_doc_id, l.weather_id AS after_doc_id,
    -e.ahead AS minutes_before, l.ahead AS minutes_after,
    if(e.ahead = 0, e.temperature, (e.temperature * l.ahead - l.temperature * e.ahead) / (l.ahead - e.ahead))
        AS temperature
FROM timed_air LEFT JOIN earlier e USING (doc_id) LEFT JOIN later l USING (doc_id)"""

_VALID_MEASURES_PREDICATE = format_each(
    "({0} IS NOT NULL OR coalesce(json_type(record, '$.{0}'), 'NULL') = 'NULL')",
    SNAPSHOT_MEASURES,
    " AND ",
)
WAREHOUSE_APPEND_LOAD_SQL = f"""WITH {RECORD_VIEWS}
SELECT file_id, record_no, station_id, {", ".join(SNAPSHOT_TYPES)}
FROM typed_records
WHERE timestamp IS NOT NULL AND list_has_all({list(SNAPSHOT_TYPES)}, json_keys(record)) AND {_VALID_MEASURES_PREDICATE}"""

CLEAN_SCHEMA_DETECT_SQL = f"""WITH {RECORD_VIEWS},
fields AS (
    SELECT field, list(DISTINCT kind) FILTER (kind != 'NULL') AS kinds, count(*) AS records,
        count(*) FILTER (kind = 'NULL') AS nulls, count(DISTINCT file_id) AS files
    FROM (FROM record_fields {qualify_latest("file_id, record_no, field", "place DESC")}) GROUP BY ALL)
SELECT field,
    CASE WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'bigint'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
        WHEN kinds = ['BOOLEAN'] THEN 'boolean' WHEN kinds = ['OBJECT'] THEN 'struct'
        WHEN kinds = ['ARRAY'] THEN 'array' ELSE 'string' END AS data_type,
    records, fields.nulls, files
FROM fields"""

WAREHOUSE_COMPACTION_SQL = f"""WITH {DAILY_VIEWS}
SELECT station_id, date, row_id, copies, first_loaded_at, {_DAILY_COLUMNS}
FROM station_days JOIN (
    SELECT station_id, date, count(*) AS copies, min(loaded_at) AS first_loaded_at FROM loads GROUP BY ALL)
USING (station_id, date)"""

_FETCHED_DAY_COLUMNS = ", ".join(
    json_number(f"{alias}.document -> '$.daily.{field}[0]'") + f" AS {name}"
    for alias, fields in (
        ("a", dict(zip(AIR_MEASURES, AIR_MEASURES))),
        ("w", _WEATHER_FIELDS),
    )
    for name, field in fields.items()
)
DAILY_INCREMENT_UPSERT_SQL = f"""WITH {DAILY_VIEWS}, {REPLY_VIEW},
usable AS (
    FROM replies WHERE is_accepted AND (document ->> '$.daily.time[*]') = [CAST(start_date AS TEXT)]
    {qualify_latest("station_id, start_date, source", "reply_id DESC")}),
fetched AS (
    SELECT station_id, start_date AS date, {_FETCHED_DAY_COLUMNS}
    FROM usable a JOIN usable w USING (station_id, start_date)
    WHERE a.source = 'daily_air' AND w.source = 'daily_weather')
SELECT f.*, if(row_id IS NULL, 'inserted', 'updated') AS change
FROM fetched f LEFT JOIN station_days USING (station_id, date)
UNION ALL
SELECT station_id, date, {_DAILY_COLUMNS}, 'kept' FROM station_days ANTI JOIN fetched USING (station_id, date)"""

WAREHOUSE_VERSION_HISTORY_SQL = f"""WITH {DAILY_VIEWS},
marked AS (
    SELECT *, row_number() OVER day = 1 OR {format_each("{0} IS DISTINCT FROM lag({0}) OVER day", DAILY_MEASURES, " OR ")}
        AS starts
    FROM loads WHERE date IS NOT NULL WINDOW day AS (PARTITION BY station_id, date ORDER BY loaded_at, row_id)),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY station_id, date ORDER BY loaded_at, row_id) AS INT)
        AS version
    FROM marked),
counted AS (SELECT *, count(*) OVER (PARTITION BY station_id, date, version) AS loads FROM numbered)
SELECT station_id, date, version, row_id, loads, loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY station_id, date ORDER BY version) AS valid_to, {_DAILY_COLUMNS}
FROM counted WHERE starts"""

_MISSING_DAYS_VIEW = """
absent AS (
    SELECT station_id, CAST(day AS DATE) AS date
    FROM stations, generate_series(DATE '2024-01-01', DATE '2025-04-07', INTERVAL 1 DAY) days(day)
    EXCEPT SELECT station_id, date FROM daily_warehouse),
runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INT) AS run FROM absent)"""

BACKFILL_GAP_REQUESTS_SQL = f"""WITH {_MISSING_DAYS_VIEW}
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS days
FROM runs GROUP BY station_id, run"""

GAP_BACKFILL_PLAN_SQL = _request_plan_sql(
    f"""WITH {_MISSING_DAYS_VIEW}
    SELECT station_id, min(date) AS start_date, max(date) AS end_date
    FROM runs GROUP BY station_id, run, year(date), month(date)""",
    *_HISTORY_REQUESTS,
)

DAILY_TABLE_PREVIEW_SQL = f"""WITH {DAILY_VIEWS}
SELECT station_id,
    CAST(row_number() OVER (PARTITION BY station_id ORDER BY date NULLS LAST, row_id) AS INT) AS position,
    row_id, date, {_DAILY_COLUMNS}
FROM loads QUALIFY position <= 5"""

RAW_ZONE_RETENTION_SQL = r"""
WITH files AS (
    SELECT *, regexp_extract(
        file_name, '(?s)^(air|weather|feed|history_air|history_weather)_(.*)\.json$', ['source', 'stamp']) AS name
    FROM raw_files QUALIFY file_id = max(file_id) OVER (PARTITION BY station_id, file_name)),
aged AS (
    SELECT *, try_strptime(name.stamp, '%Y-%m-%d_%H-%M') AS stamp,
        file_name < max(file_name) OVER (PARTITION BY station_id, name.source) AS superseded
    FROM files),
moved AS (
    SELECT *, list_min([
        run FOR run IN [TIMESTAMP '2025-04-07 06:30', TIMESTAMP '2025-04-08 06:30']
        IF superseded AND strftime(stamp, '%Y-%m-%d_%H-%M') = name.stamp AND stamp < run - INTERVAL 72 HOURS
    ]) AS moved_at
    FROM aged)
SELECT station_id, file_name, file_id, if(moved_at IS NULL, 'live', 'cold') AS zone, moved_at, sha256(content) AS sha256
FROM moved"""
