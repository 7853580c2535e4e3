"""Impute PM2.5 from the other pollutants, for missing values and stations without a PM2.5 sensor."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, ln, zeroifnull

from airshed.functions.times import in_utc
from airshed.functions.values import bounded_exp
from airshed.operators.frames import create_small_df
from airshed.schemas import POLLUTANTS, columns_ddl
from airshed.sinks.files import write_output, write_outputs
from airshed.workspace import materialize

_PREDICTORS = [name for name in POLLUTANTS if name != "pm2_5"]
# Shrinkage prior: above this many training readings, a station's own PM2.5/PM10 ratio outweighs the network's.
_PRIOR_READINGS = 3


class _RegressionFit(NamedTuple):
    """Fitted slope per predictor, plus the network-wide mean log PM2.5/PM10 ratio and ratio of totals."""

    slopes: dict[str, float]
    share: float
    ratio: float


def estimate_fine_particles(
    readings: DataFrame, train_before: datetime, output_dir: str
) -> DataFrame:
    """Train on readings before `train_before` and estimate pm2_5 for the remaining readings that have pm10.

    The target is ln(pm2_5 / pm10), modelled as the station's baseline plus a regression, pooled across stations, on
    the other pollutants' deviations from their station baselines. Stations without training data fall back to the
    network mean. Writes `station_levels`, `slopes` and `errors`, which compares the model's mean absolute error
    with that of a single network-wide ratio.
    """
    positive_readings = readings.selectExpr(
        "station_id",
        "instant",
        *(f"if({name} > 0, {name}, NULL) AS {name}" for name in POLLUTANTS),
    )
    valid_df = materialize(positive_readings.filter("pm10 IS NOT NULL")).selectExpr(
        "*", "ln(pm2_5) - ln(pm10) AS share"
    )
    is_training = col("instant") < in_utc(train_before)
    train_df = valid_df.filter(is_training).filter("share IS NOT NULL")
    baselines = write_output(
        _compute_station_baselines(train_df), output_dir, "station_levels"
    )
    fit = _fit(_with_deviations(train_df, baselines))

    estimates = _with_deviations(valid_df.filter(~is_training), baselines).select(
        "station_id",
        "instant",
        "pm10",
        expr("pm2_5 AS actual"),
        _estimate(fit).alias("estimate"),
    )
    errors = estimates.select(
        expr("count(actual) AS scored"),
        expr("avg(abs(estimate - actual)) AS model_error"),
        avg(F.abs(col("pm10") * fit.ratio - col("actual"))).alias("baseline_error"),
    )
    slopes = create_small_df(
        readings.sparkSession,
        [tuple(fit.slopes.values())],
        columns_ddl(fit.slopes, "double"),
    )
    write_outputs(output_dir, errors=errors, slopes=slopes)
    return estimates


def _compute_station_baselines(train_df: DataFrame) -> DataFrame:
    return train_df.groupBy("station_id").agg(
        expr("count(*) AS readings"),
        expr("avg(share) AS usual_share"),
        *(expr(f"avg(ln({name})) AS usual_{name}") for name in _PREDICTORS),
    )


def _with_deviations(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `off_<name>`: each predictor's log deviation from its station baseline, or 0 if either is null."""
    deviations = (
        f"coalesce(ln({name}) - usual_{name}, 0) AS off_{name}" for name in _PREDICTORS
    )
    return df.join(baselines, "station_id", "left").selectExpr("*", *deviations)


def _fit(train_df: DataFrame) -> _RegressionFit:
    """Fit a ridge regression by aggregating its normal equations in a single pass."""
    columns = [*(f"off_{name}" for name in _PREDICTORS), "(share - usual_share)"]
    cross_products = ", ".join(
        f"coalesce(sum({x} * {y}), 0)" for x in columns[:-1] for y in columns
    )
    sums, mean_log_ratio, ratio = train_df.selectExpr(
        f"array({cross_products})",
        "coalesce(avg(share), 0)",
        "coalesce(nanvl(try_divide(avg(pm2_5), avg(pm10)), 1), 1)",
    ).first()
    equations = np.reshape(sums, (len(_PREDICTORS), -1))
    slopes = np.linalg.solve(
        equations[:, :-1] + np.eye(len(_PREDICTORS)), equations[:, -1]
    )
    return _RegressionFit(
        dict(zip(_PREDICTORS, slopes.tolist())), mean_log_ratio, ratio
    )


def _estimate(fit: _RegressionFit) -> Column:
    station_weight = expr(f"readings / (readings + {_PRIOR_READINGS})")
    station_log_ratio = fit.share + zeroifnull(
        station_weight * (col("usual_share") - fit.share)
    )
    adjustment = sum(slope * col(f"off_{name}") for name, slope in fit.slopes.items())
    return bounded_exp(ln("pm10") + station_log_ratio + adjustment)
