"""Remove the effect of weather from each station's PM2.5."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, try_divide

from airshed.schemas import DAILY_WEATHER, DAY_KEY
from airshed.sinks.files import write_output
from airshed.workspace import materialize


def adjust_for_weather(station_days: DataFrame, output_dir: str) -> DataFrame:
    """Normalise daily pm2_5 to each station's average weather. Writes the regression `coefficients`."""
    complete_days = station_days.filter("pm2_5 > 0").dropna(subset=list(DAILY_WEATHER))
    complete_days = materialize(complete_days.select(*DAY_KEY, "pm2_5", *DAILY_WEATHER))
    coefficients = write_output(
        fit_weather_response(complete_days), output_dir, "coefficients"
    )
    weather_effect = " + ".join(
        f"slope_{name} * ({name} - mean_{name})" for name in DAILY_WEATHER
    )
    return (
        complete_days.join(coefficients, "station_id")
        .selectExpr(*DAY_KEY, "pm2_5", f"exp({weather_effect}) AS weather_factor")
        .selectExpr("*", "try_divide(pm2_5, weather_factor) AS adjusted_pm2_5")
    )


def fit_weather_response(station_days: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a per-station ridge regression of ln(pm2_5) on weather, giving `intercept`, `slope_<name>` and `mean_<name>`.

    The normal equations are built from aggregates, so no task needs all of a station's rows. The penalty keeps them
    solvable even with a single day or constant weather.
    """

    def build_normal_equation(name: str) -> Column:
        sums = (
            f"count(*) * covar_pop({name}, {other}) + {penalty if other == name else 0}"
            for other in (*DAILY_WEATHER, "ln(pm2_5)")
        )
        return expr(f"array({', '.join(sums)}) AS equation_{name}")

    weather_means = {f"mean_{name}": avg(name) for name in DAILY_WEATHER}
    station_stats = station_days.groupBy("station_id").agg(
        expr("avg(ln(pm2_5)) AS mean_log"),
        *(mean.alias(name) for name, mean in weather_means.items()),
        *map(build_normal_equation, DAILY_WEATHER),
    )
    indices = range(len(DAILY_WEATHER) + 1)
    solution = _solve_linear_system(
        [[expr(f"equation_{name}[{i}]") for i in indices] for name in DAILY_WEATHER]
    )
    slopes = {f"slope_{name}": slope for name, slope in zip(DAILY_WEATHER, solution)}
    mean_effect = " + ".join(f"slope_{name} * mean_{name}" for name in DAILY_WEATHER)
    return station_stats.withColumns(slopes).selectExpr(
        "station_id",
        f"mean_log - ({mean_effect}) AS intercept",
        *slopes,
        *weather_means,
    )


def _solve_linear_system(equations: Sequence[Sequence[Column]]) -> list[Column]:
    """Solve by Gaussian elimination on column expressions. Each equation is its coefficients, then its right-hand side."""
    if not equations:
        return []
    (pivot, *pivot_row), *other_rows = equations
    scaled_row = [try_divide(value, pivot) for value in pivot_row]
    sub_solution = _solve_linear_system(
        [
            [value - factor * coef for value, coef in zip(row, scaled_row)]
            for factor, *row in other_rows
        ]
    )
    return [
        scaled_row[-1] - sum(coef * x for coef, x in zip(scaled_row, sub_solution)),
        *sub_solution,
    ]
