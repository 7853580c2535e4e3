"""DuckDB reference queries for testing the models that have a closed-form solution."""

from airshed.sources.expected_sql import AIR_VIEWS, FEED_VIEWS

# Max-min formula for isotonic regression: fit(x) = max over start <= x of min over end >= x of the span's weighted mean.
FEED_INDEX_CALIBRATION_SQL = f"""WITH {AIR_VIEWS}, {FEED_VIEWS},
points AS (
    SELECT f.pm25 AS feed_pm25, count(*) AS pairs, avg(a.pm2_5) AS mean_pm2_5
    FROM feed_readings f JOIN air_readings a USING (station_id, instant)
    WHERE f.pm25 IS NOT NULL AND a.pm2_5 IS NOT NULL GROUP BY ALL),
spans AS (
    SELECT a.feed_pm25 AS start, b.feed_pm25,
        sum(b.pairs * b.mean_pm2_5) OVER onwards / sum(b.pairs) OVER onwards AS mean
    FROM points a JOIN points b ON a.feed_pm25 <= b.feed_pm25
    WINDOW onwards AS (PARTITION BY a.feed_pm25 ORDER BY b.feed_pm25)),
lowest AS (SELECT feed_pm25, min(mean) OVER (PARTITION BY start ORDER BY feed_pm25 DESC) AS mean FROM spans)
SELECT feed_pm25, pairs, mean_pm2_5, max(mean) AS fitted_pm2_5
FROM points JOIN lowest USING (feed_pm25) GROUP BY ALL"""
