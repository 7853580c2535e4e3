"""DuckDB reference queries that produce the expected report results for the tests."""

from airshed.schemas import AIR_MEASURES, DAILY_WEATHER, PARTICULATES
from airshed.sources.expected_sql import (
    AIR_HISTORY_VIEWS,
    AIR_VIEWS,
    DAILY_VIEWS,
    WEATHER_VIEWS,
    unpivot_pollutants,
    format_each,
    nearest_time_join,
    utc,
)

_MONTH_EXPR = "CAST(date_trunc('month', date) AS DATE)"
_WEATHER_MATCH_VIEWS = f"""{AIR_VIEWS}, {WEATHER_VIEWS},
matches AS (
    SELECT a.*, w.doc_id AS weather_id, windspeed, winddirection, weathercode
    {nearest_time_join("local_air", "local_weather", "local_time")})"""

PERIOD_SUMMARY_SQL = f"""WITH {DAILY_VIEWS}
SELECT extent || '_' || unit AS level, if(extent = 'station', d.station_id, NULL) AS station_id,
    CAST(date_trunc(unit, date) AS DATE) AS period_start, count(*) AS days,
    count(DISTINCT d.station_id) AS stations, {format_each("avg({0}) AS {0}", AIR_MEASURES)},
    max(temp_max) AS temp_max, min(temp_min) AS temp_min, avg(precipitation) AS precipitation
FROM station_days d, (VALUES ('station'), ('network')) extents(extent), (VALUES ('month'), ('year')) units(unit)
GROUP BY 1, 2, 3"""

YEARLY_LIMIT_EXCEEDANCES_SQL = f"""WITH {DAILY_VIEWS},
judged AS (
    SELECT *, value > if(pollutant = 'pm10', 50, 25) AS exceeds
    FROM {unpivot_pollutants("station_days", PARTICULATES)} WHERE value IS NOT NULL)
SELECT station_id, CAST(year(date) AS INT) AS year, pollutant, CAST(count(*) AS INT) AS valid_days,
    avg(value) AS annual_mean, CAST(count(*) FILTER (exceeds) AS INT) AS exceedance_days,
    (list(date ORDER BY date) FILTER (exceeds))[36] AS breach_date,
    list(value ORDER BY value DESC)[36] AS value_36th
FROM judged GROUP BY ALL"""

POLLUTION_EPISODES_SQL = f"""WITH {DAILY_VIEWS},
high AS (
    SELECT *, date - lag(date) OVER (PARTITION BY station_id ORDER BY date) IS DISTINCT FROM 1 AS starts
    FROM station_days WHERE pm10 > 50),
spells AS (SELECT *, max(date) FILTER (starts) OVER (PARTITION BY station_id ORDER BY date) AS start_date FROM high)
SELECT station_id, start_date, max(date) AS end_date, CAST(count(*) AS INT) AS days, avg(pm10) AS mean_pm10,
    max(pm10) AS peak_pm10, first(date ORDER BY pm10 DESC, date) AS peak_date, min(temp_min) AS temp_min,
    sum(precipitation) AS precipitation
FROM spells GROUP BY ALL HAVING count(*) >= 2"""

POLLUTION_WEATHER_CORRELATION_SQL = f"""WITH {DAILY_VIEWS}
SELECT p.station_id, p.pollutant, w.pollutant AS weather, lag_days, count(*) AS pairs,
    if(count(DISTINCT p.value) > 1 AND count(DISTINCT w.value) > 1, corr(p.value, w.value), NULL) AS correlation
FROM (FROM {unpivot_pollutants("station_days")}, (VALUES (0), (1), (2)) lags(lag_days)) p
JOIN {unpivot_pollutants("station_days", DAILY_WEATHER)} w ON w.station_id = p.station_id AND w.date = p.date - lag_days
WHERE p.value IS NOT NULL AND w.value IS NOT NULL GROUP BY ALL HAVING count(*) >= 3"""

MOST_POLLUTED_STATIONS_SQL = f"""WITH {DAILY_VIEWS},
months AS (
    SELECT {_MONTH_EXPR} AS month, station_id, CAST(count(pm2_5) AS INT) AS days, round(avg(pm2_5), 6) AS mean_pm2_5
    FROM station_days GROUP BY ALL HAVING count(pm2_5) >= 15)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY mean_pm2_5 DESC, station_id) AS INT) AS position,
    station_id, name, days, mean_pm2_5
FROM months LEFT JOIN stations USING (station_id) QUALIFY position <= 10"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""WITH {DAILY_VIEWS},
known AS (
    SELECT *, {_MONTH_EXPR} AS month, strftime(date, '%m-%d') AS day
    FROM {unpivot_pollutants("station_days")} WHERE value IS NOT NULL)
SELECT station_id, a.month, pollutant, CAST(count(*) AS INT) AS days, avg(a.value) AS mean_now,
    avg(b.value) AS mean_before, if(avg(b.value) > 0, avg(a.value) / avg(b.value), NULL) AS ratio
FROM known a JOIN known b USING (station_id, pollutant, day) WHERE year(a.date) = year(b.date) + 1 GROUP BY ALL"""

STATION_POLLUTION_TREND_SQL = f"""WITH {DAILY_VIEWS},
levels AS (
    SELECT station_id, CAST(date_trunc('week', date) AS DATE) AS monday, quantile_disc(pm2_5, 0.5) AS level
    FROM station_days WHERE pm2_5 IS NOT NULL GROUP BY ALL),
slopes AS (
    SELECT station_id, a.monday, (b.level - a.level) / ((b.monday - a.monday) / 7) AS slope
    FROM levels a JOIN levels b USING (station_id) WHERE a.monday < b.monday)
SELECT station_id, CAST(count(DISTINCT monday) + 1 AS INT) AS weeks, median(slope) AS slope_per_week,
    count(*) FILTER (slope > 0) AS rising_pairs, count(*) FILTER (slope < 0) AS falling_pairs
FROM slopes GROUP BY ALL"""

OZONE_DAILY_MAX_8H_SQL = f"""WITH {AIR_VIEWS},
running AS (
    SELECT station_id, a.instant, a.local_time, if(count(b.ozone) >= 6, avg(b.ozone), NULL) AS mean
    FROM air_readings a JOIN air_readings b USING (station_id)
    WHERE b.instant <= a.instant AND b.instant > a.instant - INTERVAL 8 HOURS GROUP BY ALL)
SELECT station_id, CAST(local_time AS DATE) AS date, CAST(count(mean) AS INT) AS windows, max(mean) AS max_8h
FROM running GROUP BY ALL"""

AIR_INDEX_BAND_HOURS_SQL = f"""WITH {AIR_HISTORY_VIEWS},
bands AS (
    SELECT station_id, {_MONTH_EXPR} AS month,
        CASE WHEN european_aqi > 100 THEN 'extreme' WHEN european_aqi > 80 THEN 'very_poor'
            WHEN european_aqi > 60 THEN 'poor' WHEN european_aqi > 40 THEN 'moderate'
            WHEN european_aqi > 20 THEN 'fair' WHEN european_aqi >= 0 THEN 'good' ELSE 'unknown' END AS band,
        count(*) AS hours
    FROM newest_hours GROUP BY ALL)
SELECT *, hours / sum(hours) OVER (PARTITION BY station_id, month) AS share FROM bands"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {AIR_VIEWS}
SELECT station_id, isodow(local_time) >= 6 AS weekend, CAST(hour(local_time) AS INT) AS hour, count(*) AS readings,
    avg(pm2_5) AS pm2_5, avg(nitrogen_dioxide) AS nitrogen_dioxide, avg(ozone) AS ozone
FROM station_hours GROUP BY ALL"""

POLLUTION_WIND_ROSE_SQL = f"""WITH {_WEATHER_MATCH_VIEWS}
SELECT station_id,
    CASE WHEN windspeed < 1 THEN 'calm'
        WHEN winddirection BETWEEN 0 AND 360
        THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + CAST(round(winddirection / 45) AS BIGINT)]
        ELSE 'unknown' END AS sector,
    count(*) AS readings, avg(pm2_5) AS mean_pm2_5, count(*) FILTER (pm2_5 > 25) / count(*) AS high_share
FROM matches WHERE weather_id IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY ALL"""

POLLUTION_BY_WEATHER_CODE_SQL = f"""WITH {_WEATHER_MATCH_VIEWS}
SELECT weathercode, pollutant, count(*) AS readings, count(DISTINCT station_id) AS stations,
    avg(value) AS mean_value, list_sort(list(value))[(count(*) + 1) // 2] AS median_value,
    list_sort(list(value))[(95 * count(*) + 99) // 100] AS p95_value
FROM {unpivot_pollutants("matches")} WHERE weathercode IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""

FEED_ATTRIBUTION_CREDITS_SQL = f"""
SELECT coalesce(entry.name, '') AS name, coalesce(entry.url, '') AS url, count(DISTINCT doc_id) AS documents,
    count(DISTINCT station_id) AS stations, {utc("min(captured_at)")} AS first_seen,
    {utc("max(captured_at)")} AS last_seen
FROM (SELECT *, unnest(data.attributions) AS entry FROM station_feed WHERE status = 'ok')
WHERE concat(entry.name, entry.url) != '' GROUP BY ALL"""

DOMINANT_POLLUTANT_SHARES_SQL = f"""WITH {AIR_VIEWS},
bounds(pollutant, steps) AS (VALUES
    ('pm2_5', [0, 10, 20, 25, 50, 75]), ('pm10', [0, 20, 40, 50, 100, 150]),
    ('nitrogen_dioxide', [0, 40, 90, 120, 230, 340]), ('ozone', [0, 50, 100, 130, 240, 380]),
    ('sulphur_dioxide', [0, 100, 200, 350, 500, 750])),
rated AS (
    SELECT station_id, CAST(date_trunc('month', local_time) AS DATE) AS month, doc_id, pollutant,
        least(5, len(list_filter(steps, lambda step: step <= value))) AS band,
        floor(20 * (band - 1) + (value - steps[band]) * 20 / (steps[band + 1] - steps[band]) + 0.5) AS points
    FROM {unpivot_pollutants("air_readings")} JOIN bounds USING (pollutant) WHERE value >= 0),
indexed AS (
    SELECT station_id, CAST(date_trunc('month', local_time) AS DATE) AS month, doc_id, european_aqi AS points,
        count(*) OVER (PARTITION BY station_id, date_trunc('month', local_time)) AS total
    FROM air_readings WHERE european_aqi NOT NULL)
SELECT station_id, month, coalesce(worst.pollutant, 'unexplained') AS pollutant, count(*) AS readings,
    count(*) / any_value(total) AS share
FROM indexed LEFT JOIN (FROM rated QUALIFY points = max(points) OVER (PARTITION BY doc_id)) AS worst
    USING (station_id, month, doc_id, points)
GROUP BY ALL"""
