"""Convert the station feed's index values to concentrations."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.sources.feed import feed_readings
from airshed.sources.polls import air_readings
from airshed.workspace import materialize


def calibrate_feed_index(station_feed: DataFrame, air_current: DataFrame) -> DataFrame:
    """Fit an isotonic regression from the feed's pm25 index to pm2_5, using readings joined on station and instant.

    Pairs are first averaged per index value. Weighting the fit by pair count gives the same curve as the raw pairs.
    """
    join_keys = ["station_id", "instant"]
    feed = feed_readings(station_feed, ["pm25"]).selectExpr(
        *join_keys, "pm25 AS feed_pm25"
    )
    air = air_readings(air_current, ["pm2_5"]).select(*join_keys, "pm2_5")
    calibration_points = materialize(
        feed.join(air.hint("merge"), join_keys)
        .dropna()
        .groupBy("feed_pm25")
        .agg(expr("count(*) AS pairs"), expr("avg(pm2_5) AS mean_pm2_5"))
    )
    if calibration_points.isEmpty():
        return calibration_points.selectExpr("*", "mean_pm2_5 AS fitted_pm2_5")
    estimator = IsotonicRegression(
        featuresCol="feed_pm25",
        labelCol="mean_pm2_5",
        weightCol="pairs",
        predictionCol="fitted_pm2_5",
    )
    return estimator.fit(calibration_points).transform(calibration_points)
