"""DuckDB reference queries that give the expected results of the geospatial analyses in tests."""

from airshed.sources.expected_sql import AIR_VIEWS, DAILY_VIEWS, WEATHER_VIEWS

_DISTANCE = """CAST(round(2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    )))) AS BIGINT)"""
_DISTANCES = f"""
placed AS (FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
distances AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) AS INT) AS position
    FROM (SELECT a.station_id, b.station_id AS neighbour_id, {_DISTANCE} AS distance_m
        FROM placed a JOIN placed b ON a.station_id != b.station_id))"""

NEAREST_STATIONS_SQL = f"""WITH {_DISTANCES}
SELECT station_id, position, neighbour_id, distance_m FROM distances WHERE position <= 5"""

NEIGHBOUR_OUTLIER_DAYS_SQL = f"""WITH {_DISTANCES}, {DAILY_VIEWS},
compared AS (
    SELECT d.station_id, d.date, d.pm10, quantile_disc(n.pm10, 0.5) AS baseline, CAST(count(*) AS INT) AS neighbours
    FROM station_days d JOIN distances USING (station_id)
    JOIN station_days n ON n.station_id = neighbour_id AND n.date = d.date
    WHERE position <= 5 AND distance_m <= 25000 AND d.pm10 > 0 AND n.pm10 > 0 GROUP BY ALL)
SELECT *, if(pm10 > baseline, 'high', 'low') AS direction
FROM compared WHERE neighbours >= 2 AND pm10 NOT BETWEEN baseline / 2 AND baseline * 2"""

WEATHER_FROM_NEIGHBOUR_SQL = f"""WITH {_DISTANCES}, {AIR_VIEWS}, {WEATHER_VIEWS},
orphans AS (
    SELECT doc_id, station_id, instant FROM air_polls a
    WHERE instant IS NOT NULL AND NOT EXISTS (
        FROM weather_polls w WHERE w.station_id = a.station_id AND abs(epoch(w.instant - a.instant)) <= 21600)),
choices AS (
    SELECT a.doc_id, w.station_id AS weather_station_id, w.doc_id AS weather_doc_id, distance_m, temperature,
        windspeed, winddirection, weathercode
    FROM orphans a JOIN distances USING (station_id) JOIN weather_polls w ON w.station_id = neighbour_id
    WHERE distance_m <= 25000 AND abs(epoch(w.instant - a.instant)) <= 21600
    QUALIFY row_number() OVER (
        PARTITION BY a.doc_id ORDER BY position, abs(epoch(w.instant - a.instant)), w.instant, w.doc_id DESC) = 1)
FROM orphans LEFT JOIN choices USING (doc_id)"""

POLLUTION_GRID_MAP_SQL = f"""WITH {_DISTANCES}, {DAILY_VIEWS},
grid AS (
    SELECT CAST(north AS INT) AS lat_index, CAST(east AS INT) AS lon_index, north / 4 AS latitude,
        east / 4 AS longitude
    FROM range(-360, 361) rows(north), range(-720, 720) columns(east)),
in_range AS (
    SELECT station_id, lat_index, lon_index, pow(greatest({_DISTANCE}, 100), -2) AS weight
    FROM placed a JOIN grid b ON b.latitude BETWEEN a.latitude - 0.3 AND a.latitude + 0.3
    WHERE {_DISTANCE} <= 25000)
SELECT date, lat_index, lon_index, count(*) AS stations, sum(weight * pm2_5) / sum(weight) AS pm2_5
FROM station_days JOIN in_range USING (station_id) WHERE pm2_5 >= 0 GROUP BY ALL"""

STATION_REGIONS_SQL = f"""WITH RECURSIVE {_DISTANCES},
links AS (FROM distances WHERE distance_m <= 10000),
reached(origin, station_id) AS (
    SELECT station_id, station_id FROM placed
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (station_id))
SELECT origin AS station_id, min(station_id) AS region_id, count(*) AS region_size,
    (SELECT count(*) FROM links WHERE links.station_id = origin) AS links
FROM reached GROUP BY origin"""

REGIONAL_POLLUTION_EVENTS_SQL = f"""WITH RECURSIVE {_DISTANCES}, {DAILY_VIEWS},
high AS (FROM station_days WHERE pm10 > 50),
links AS (
    SELECT a.row_id, b.row_id AS other FROM high a JOIN high b USING (station_id) WHERE abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.row_id, b.row_id FROM high a JOIN distances USING (station_id)
    JOIN high b ON b.station_id = neighbour_id AND b.date = a.date WHERE distance_m <= 25000),
reached(origin, row_id) AS (
    SELECT row_id, row_id FROM high
    UNION SELECT origin, other FROM reached JOIN links USING (row_id) WHERE origin < other),
events AS (SELECT row_id, min(origin) AS event FROM reached GROUP BY ALL)
SELECT min(date) AS start_date, first(station_id ORDER BY date, station_id) AS first_station_id,
    max(date) AS end_date, count(*) AS station_days, count(DISTINCT station_id) AS stations, max(pm10) AS peak_pm10
FROM high JOIN events USING (row_id) GROUP BY event"""
