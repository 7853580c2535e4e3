"""Next-day forecasts per station: pm2_5 concentration and the probability of exceeding the pm10 limit.

Pollution is mean-reverting, so both models use the station's rolling mean of the target and each pollutant's current
deviation from its own rolling mean. Features are log-transformed, which dampens spikes and lets one model fit both
low- and high-pollution stations. Features never use data from later dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lead,
    lit,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from airshed.functions.values import bounded_exp
from airshed.operators.frames import union_all
from airshed.schemas import DAILY_LIMITS, DAY_KEY, POLLUTANTS
from airshed.sinks.files import write_output
from airshed.workspace import materialize, run_concurrently

FEATURE_COLUMNS = (*POLLUTANTS, "precipitation")
_ROLLING_WINDOW_DAYS = 28
_RIDGE_PENALTY = 1e-4


def build_next_day_features(days: DataFrame, target: str) -> DataFrame:
    """Return station-days with a non-null `target`, with model `inputs` and the next calendar day's `actual` value."""
    station_window = Window.partitionBy("station_id").orderBy("day_number")
    log_transformed = days.selectExpr(
        "*",
        "unix_date(date) AS day_number",
        *(
            f"log1p(if({name} < 0, 0, {name})) AS log_{name}"
            for name in FEATURE_COLUMNS
        ),
    )
    windowed = log_transformed.withColumns(
        {
            "next": lead(struct("day_number", target)).over(station_window),
            **{
                f"level_{name}": _rolling_mean(f"log_{name}", station_window)
                for name in POLLUTANTS
            },
        }
    )
    deviations = (f"coalesce(log_{name} - level_{name}, 0)" for name in POLLUTANTS)
    return windowed.filter(f"{target} IS NOT NULL").selectExpr(
        "station_id",
        "date",
        target,
        f"if(next.day_number = day_number + 1, next.{target}, NULL) AS actual",
        f"array(level_{target}, coalesce(log_precipitation, 0), {', '.join(deviations)}) AS inputs",
    )


def _rolling_mean(column: str, window: WindowSpec) -> Column:
    """Return the mean over the last `_ROLLING_WINDOW_DAYS` days.

    Uses running totals because Spark recomputes a sliding frame for every row.
    """
    to_date, expired = (
        window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -_ROLLING_WINDOW_DAYS)
    )
    total, count = F.sum(column), F.count(column)
    rolling_sum = total.over(to_date) - zeroifnull(total.over(expired))
    return try_divide(rolling_sum, count.over(to_date) - count.over(expired))


def predict_fine_particles(
    features: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add the next-day pm2_5 forecast as `predicted`. Fall back to today's value if there is no model."""
    if model is None:
        return features.withColumn("predicted", expr("greatest(pm2_5, 0)"))
    predicted = greatest(bounded_exp("prediction") - 1, lit(0.0))
    return model.transform(_with_feature_vector(features)).select(
        *features.columns, predicted.alias("predicted")
    )


def predict_exceedance(
    features: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the `probability` of a next-day pm10 exceedance. Fall back to today's outcome if there is no model."""
    if model is None:
        return features.withColumn(
            "probability", expr(f"double(pm10 > {DAILY_LIMITS['pm10']})")
        )
    scored = model.transform(_with_feature_vector(features))
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("probability")
    )


def forecast_fine_particles(
    days: DataFrame, train_before: date, folder: str
) -> DataFrame:
    """Train on the days before `train_before` and forecast pm2_5 from that date on.

    Saves the model as `model`, for `LinearRegressionModel.load`, and writes `errors`: the mean absolute error
    of the model and of a persistence baseline that repeats today's value.
    """
    features = materialize(build_next_day_features(days, "pm2_5"))
    training = _filter_training_rows(features, train_before).withColumn(
        "label", expr("log1p(greatest(actual, 0))")
    )
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    model = (
        None if training.isEmpty() else estimator.fit(_with_feature_vector(training))
    )
    forecasts = predict_fine_particles(
        features.filter(f"date >= DATE '{train_before}'"), model
    ).drop("inputs")
    errors = forecasts.selectExpr(
        "count(actual) AS scored",
        "avg(abs(predicted - actual)) AS model_error",
        "avg(abs(pm2_5 - actual)) AS baseline_error",
    )
    _save_model_and_errors(model, errors, folder)
    return forecasts


def forecast_exceedance(days: DataFrame, train_before: date, folder: str) -> DataFrame:
    """Train on the days before `train_before` and predict exceedance probabilities from that date on.

    Saves the model as `model`, for `LogisticRegressionModel.load`, and writes `errors`: the mean squared error
    (Brier score) of the model and of a baseline that predicts the training exceedance rate given today's outcome.
    """
    limit = DAILY_LIMITS["pm10"]
    exceeds_next = col("actual") > limit
    features = materialize(build_next_day_features(days, "pm10")).withColumns(
        {
            "exceeds_today": col("pm10") > limit,
            "exceeds_next": exceeds_next,
            "label": exceeds_next.cast("double"),
        }
    )
    training = _filter_training_rows(features, train_before)
    base_rates = dict(training.groupBy("exceeds_today").avg("label").collect())
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4)
    model = estimator.fit(_with_feature_vector(training)) if base_rates else None
    forecasts = predict_exceedance(
        features.filter(f"date >= DATE '{train_before}'"), model
    )
    baseline = f"if(exceeds_today, {base_rates.get(True, 0.0)}D, {base_rates.get(False, 0.0)}D)"
    errors = forecasts.selectExpr(
        "count(label) AS scored",
        "avg(pow(probability - label, 2)) AS model_error",
        f"avg(pow({baseline} - label, 2)) AS baseline_error",
    )
    _save_model_and_errors(model, errors, folder)
    return forecasts.select(
        "station_id", "date", "exceeds_today", "exceeds_next", "probability"
    )


def train_forecast_models(
    days: DataFrame, train_before: date, folder: str
) -> DataFrame:
    """Train and save both models under a new `folder`, and return their errors on the days from `train_before` on."""
    trainers = {
        "fine_particles": forecast_fine_particles,
        "exceedance": forecast_exceedance,
    }
    for name, train in trainers.items():
        train(days, train_before, f"{folder}/{name}")
    read_parquet = days.sparkSession.read.parquet
    return union_all(
        read_parquet(f"{folder}/{name}/errors").select(lit(name).alias("model"), "*")
        for name in trainers
    )


def forecast_next_day(days: DataFrame, today: date, folder: str) -> DataFrame:
    """Return each station's next-day `predicted` pm2_5 and exceedance `probability`.

    Uses the models saved by `train_forecast_models` and reads only the last four weeks. If a station is missing
    today's pm2_5 or pm10, the corresponding forecast is null.
    """
    recent = days.filter(
        col("date").between(today - timedelta(_ROLLING_WINDOW_DAYS - 1), today)
    )
    pm2_5_features, pm10_features = (
        build_next_day_features(recent, target).filter(col("date") == today)
        for target in ("pm2_5", "pm10")
    )
    concentrations = predict_fine_particles(
        pm2_5_features, LinearRegressionModel.load(f"{folder}/fine_particles/model")
    )
    probabilities = predict_exceedance(
        pm10_features, LogisticRegressionModel.load(f"{folder}/exceedance/model")
    )
    return concentrations.select(*DAY_KEY, "predicted").join(
        probabilities.select(*DAY_KEY, "probability"), DAY_KEY, "full"
    )


def _filter_training_rows(features: DataFrame, train_before: date) -> DataFrame:
    """Keep labeled rows whose label date (the next day) falls within the training period."""
    return features.filter(
        f"actual IS NOT NULL AND date < date_sub(DATE '{train_before}', 1)"
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector("inputs"))


def _save_model_and_errors(
    model: MLWritable | None, errors: DataFrame, folder: str
) -> None:
    save_tasks = [] if model is None else [lambda: model.save(f"{folder}/model")]
    run_concurrently(
        errors.sparkSession, lambda: write_output(errors, folder, "errors"), *save_tasks
    )
