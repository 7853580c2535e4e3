"""DuckDB reference queries that produce the expected results for the data quality tests."""

from airshed.schemas import AIR_MEASURES, PARTICULATES
from airshed.sources.expected_sql import (
    AIR_HISTORY_VIEWS,
    AIR_VIEWS,
    DAILY_VIEWS,
    FEED_VIEWS,
    REPLY_VIEW,
    unpivot_pollutants,
    qualify_latest,
    nearest_time_join,
    utc,
)

_DOCUMENT_METADATA_VIEW = """
envelopes AS (
    SELECT 'air' AS source, doc_id, station_id, latitude, longitude, timezone FROM air_current
    UNION SELECT 'weather', doc_id, station_id, latitude, longitude, timezone FROM weather_current)"""
_VALID_POSITION_PREDICATE = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

FAILED_REQUEST_RETRY_LIST_SQL = f"""WITH {REPLY_VIEW}
SELECT reply_id, station_id, source, start_date, end_date, count(*) OVER request AS attempts, captured_at, status,
    CASE WHEN status IS NULL THEN 'timeout' WHEN status = 429 THEN 'rate_limited'
        WHEN status >= 500 THEN 'server_error' WHEN status >= 400 THEN 'client_error' ELSE 'bad_json' END AS reason
FROM replies WINDOW request AS (PARTITION BY station_id, source, start_date, end_date)
QUALIFY reply_id = max(reply_id) OVER request AND NOT bool_or(is_accepted) OVER request"""

FETCH_RELIABILITY_REPORT_SQL = f"""WITH {REPLY_VIEW}
SELECT source, CAST(captured_at AS DATE) AS day, count(*) AS attempts,
    count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status BETWEEN 400 AND 499 AND status != 429) AS client_errors,
    count(*) FILTER (status >= 500) AS server_errors,
    count(*) FILTER (status < 400 AND document IS NULL) AS bad_payloads,
    count(*) FILTER (is_accepted) AS accepted, count(DISTINCT (station_id, start_date, end_date)) AS requests,
    count(DISTINCT (station_id, start_date, end_date)) FILTER (is_accepted) AS answered
FROM replies GROUP BY ALL"""

STATION_REGISTRY_AUDIT_SQL = f"""WITH {_DOCUMENT_METADATA_VIEW},
problems AS (
    SELECT station_id, 'unknown' AS problem FROM envelopes ANTI JOIN stations USING (station_id)
    UNION SELECT station_id, 'silent' FROM stations ANTI JOIN envelopes USING (station_id)
    UNION SELECT station_id, 'bad_position' FROM stations WHERE ({_VALID_POSITION_PREDICATE}) IS NOT TRUE
    UNION SELECT a.station_id, 'shared_position' FROM stations a JOIN stations b USING (latitude, longitude)
        WHERE a.station_id != b.station_id AND {_VALID_POSITION_PREDICATE}
    UNION SELECT station_id, 'no_zone' FROM stations WHERE timezone IS NULL OR timezone = ''
    UNION SELECT station_id, 'zone_mismatch' FROM stations s JOIN envelopes e USING (station_id)
        WHERE s.timezone != '' AND s.timezone != e.timezone)
SELECT station_id, problem, count(doc_id) AS documents
FROM problems LEFT JOIN envelopes USING (station_id) GROUP BY ALL"""

SHARED_GRID_REQUESTS_SQL = f"""WITH {_DOCUMENT_METADATA_VIEW}
SELECT source, station_id, latitude, longitude, timezone, count(*) OVER point AS group_size,
    min(station_id) OVER point AS fetch_station_id
FROM (FROM envelopes WHERE {_VALID_POSITION_PREDICATE} {qualify_latest("source, station_id")})
WINDOW point AS (PARTITION BY source, latitude, longitude, timezone)"""

DAILY_DATA_CAPTURE_SQL = f"""WITH {AIR_VIEWS}
SELECT station_id, CAST(local_time AS DATE) AS date, pollutant, CAST(count(*) AS INT) AS hours,
    CAST(count(*) FILTER (value >= 0) AS INT) AS valid_hours,
    CAST(count(*) FILTER (value < 0) AS INT) AS negative_hours, count(*) FILTER (value >= 0) >= 18 AS sufficient
FROM {unpivot_pollutants("station_hours")} GROUP BY ALL"""

STUCK_SENSOR_RUNS_SQL = f"""WITH {AIR_VIEWS},
marked AS (
    SELECT *, (value = lag(value) OVER series AND epoch(instant - lag(instant) OVER series) <= 3600) IS NOT TRUE
        AS starts
    FROM {unpivot_pollutants("air_readings")} WINDOW series AS (PARTITION BY station_id, pollutant ORDER BY instant)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station_id, pollutant ORDER BY instant) AS run
    FROM marked)
SELECT station_id, pollutant, min(instant) AS first_instant, max(instant) AS last_instant,
    count(*) AS readings, value
FROM numbered GROUP BY station_id, pollutant, run, value HAVING count(*) >= 6"""

SENSOR_SPIKE_FLAGS_SQL = f"""WITH {AIR_VIEWS}, positive AS (FROM {unpivot_pollutants("air_readings")} WHERE value > 0)
SELECT station_id, a.instant, pollutant, a.doc_id, a.value, quantile_disc(b.value, 0.5) AS baseline,
    CAST(count(*) AS INT) AS neighbours
FROM positive a JOIN positive b USING (station_id, pollutant)
WHERE abs(epoch_us(a.instant) - epoch_us(b.instant)) BETWEEN 1 AND 10800000000
GROUP BY ALL HAVING neighbours >= 3 AND a.value > 4 * baseline"""

HOURLY_GAP_FILL_SQL = f"""WITH {AIR_VIEWS},
known AS (
    SELECT station_id, pollutant, instant, value, lead(value) OVER series AS next_value,
        epoch(lead(instant) OVER series - instant) / 3600 AS gap
    FROM {unpivot_pollutants("air_readings", PARTICULATES)} WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY station_id, pollutant ORDER BY instant))
SELECT station_id, pollutant, instant, value, false AS filled FROM known
UNION ALL
SELECT station_id, pollutant, instant + to_hours(step), value + (next_value - value) * step / gap, true
FROM known, range(1, 6) steps(step) WHERE gap <= 6 AND step < gap"""

POLL_HISTORY_AGREEMENT_SQL = f"""WITH {AIR_VIEWS}, {AIR_HISTORY_VIEWS},
fetched AS (FROM air_hours {qualify_latest("station_id, time", "doc_id DESC, pos DESC")})
SELECT station_id, pollutant, count(*) AS pairs, count(*) FILTER (p.value != h.value) AS revised,
    avg(p.value - h.value) AS bias, sqrt(avg(pow(p.value - h.value, 2))) AS rmse,
    max(abs(p.value - h.value)) AS max_difference
FROM {unpivot_pollutants("local_air")} p JOIN {unpivot_pollutants("fetched")} h USING (station_id, pollutant)
WHERE p.local_time = h.time AND p.value IS NOT NULL AND h.value IS NOT NULL GROUP BY ALL"""

FEED_AIR_AGREEMENT_SQL = f"""WITH {AIR_VIEWS}, {FEED_VIEWS},
matches AS (
    SELECT a.station_id, a.pm25 AS x, w.pm2_5 AS y
    {nearest_time_join("feed_readings", "air_readings", "instant")}),
ranked AS (
    SELECT station_id,
        rank() OVER (PARTITION BY station_id ORDER BY x) + count(*) OVER (PARTITION BY station_id, x) / 2 AS rank_x,
        rank() OVER (PARTITION BY station_id ORDER BY y) + count(*) OVER (PARTITION BY station_id, y) / 2 AS rank_y
    FROM matches WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT station_id, count(*) AS pairs,
    if(count(*) >= 3 AND count(DISTINCT rank_x) > 1 AND count(DISTINCT rank_y) > 1, corr(rank_x, rank_y), NULL)
        AS rank_correlation
FROM ranked GROUP BY ALL"""

FEED_FORECAST_ACCURACY_SQL = f"""WITH {FEED_VIEWS},
observed AS (
    SELECT station_id, date AS day, pollutant AS variable, avg(value) AS observation
    FROM {unpivot_pollutants("feed_readings", ["o3", "pm10", "pm25"])} WHERE value IS NOT NULL GROUP BY ALL),
issued AS (
    FROM forecasts
    WHERE lead_days >= 1 AND avg_value IS NOT NULL
        AND doc_id IN (SELECT max(doc_id) FROM feed_readings GROUP BY station_id, date)
    {qualify_latest("doc_id, variable, day", "pos DESC")})
SELECT variable, lead_days, count(*) AS pairs, avg(avg_value - observation) AS bias,
    avg(abs(avg_value - observation)) AS mae
FROM issued JOIN observed USING (station_id, day, variable) GROUP BY ALL"""

WAREHOUSE_RECONCILIATION_SQL = f"""WITH {AIR_HISTORY_VIEWS}, {DAILY_VIEWS}
SELECT station_id, date, pollutant, a.value AS recomputed, d.value AS stored,
    CASE WHEN row_id IS NULL THEN 'not_loaded'
        WHEN (a.value IS NULL AND d.value IS NULL) OR round(abs(a.value - d.value), 6) <= 1 THEN 'agrees'
        ELSE 'differs' END AS verdict
FROM {unpivot_pollutants("air_days", PARTICULATES)} a
LEFT JOIN {unpivot_pollutants("station_days", PARTICULATES)} d USING (station_id, date, pollutant)"""

IMPLAUSIBLE_DAILY_VALUES_SQL = f"""WITH {DAILY_VIEWS}
SELECT station_id, date, row_id, 'negative_' || pollutant AS rule, -value AS excess
FROM {unpivot_pollutants("station_days", [*AIR_MEASURES, "precipitation"])} WHERE value < 0
UNION ALL
SELECT station_id, date, row_id, 'pm2_5_above_pm10', pm2_5 - pm10 FROM station_days WHERE pm2_5 > pm10
UNION ALL
SELECT station_id, date, row_id, 'temp_min_above_temp_max', temp_min - temp_max
FROM station_days WHERE temp_min > temp_max"""

HISTORY_REVISIONS_BY_AGE_SQL = f"""WITH {AIR_HISTORY_VIEWS},
fetched AS (FROM {unpivot_pollutants("air_hours")}),
newest AS (FROM fetched {qualify_latest("station_id, time, pollutant", "doc_id DESC, pos DESC")}),
changes AS (
    SELECT pollutant, CAST(CAST({utc("captured_at")} AS DATE) - CAST(time AS DATE) AS INT) AS age_days,
        abs(n.value - f.value) AS change
    FROM fetched f JOIN newest n USING (station_id, time, pollutant) JOIN air_history d ON d.doc_id = f.doc_id
    WHERE f.doc_id != n.doc_id AND change IS NOT NULL)
SELECT pollutant, age_days, count(*) AS refetched, count(*) FILTER (change != 0) AS revised,
    avg(change) AS mean_change, max(change) AS max_change
FROM changes GROUP BY ALL"""
