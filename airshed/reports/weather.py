"""Reports on pollution by wind direction and weather condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, when

from airshed.functions.values import unpivot_pollutants
from airshed.operators.ranks import cumulative_counts, exact_percentile
from airshed.plans.weather_match import with_nearest_weather
from airshed.schemas import DAILY_LIMITS, POLLUTANTS
from airshed.sources.polls import air_polls, readings, weather_polls
from airshed.workspace import materialize

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def join_readings_with_weather(
    air_current_df: DataFrame,
    weather_current_df: DataFrame,
    pollutants: Sequence[str],
    weather_cols: Sequence[str],
) -> DataFrame:
    """Join each air reading to the `weather_cols` of the observation nearest in time, dropping unmatched readings."""
    air_df = readings(air_polls(air_current_df, pollutants), "timestamp").select(
        "station_id", "timestamp", *pollutants
    )
    weather_df = readings(weather_polls(weather_current_df, weather_cols), "timestamp")
    joined_df = with_nearest_weather(
        air_df,
        weather_df.select("station_id", "timestamp", "doc_id", *weather_cols),
        "doc_id",
    )
    return joined_df.filter("doc_id IS NOT NULL").drop("doc_id")


def compute_wind_rose(
    matched_df: DataFrame,
    calm_threshold: float = 1.0,
    pm2_5_limit: float = DAILY_LIMITS["pm2_5"],
) -> DataFrame:
    """Aggregate each station's pm2_5 by wind sector: the compass point the wind came from, `calm` or `unknown`."""
    compass_point = get(
        lit(list(COMPASS_POINTS)), expr("int((winddirection + 22) DIV 45 % 8)")
    )
    sector = (
        when(expr(f"windspeed < {calm_threshold}"), "calm")
        .when(expr("winddirection BETWEEN 0 AND 360"), compass_point)
        .otherwise("unknown")
    )
    return (
        matched_df.filter("pm2_5 IS NOT NULL")
        .groupBy("station_id", sector.alias("sector"))
        .agg(
            expr("count(*) AS readings"),
            expr("avg(pm2_5) AS mean_pm2_5"),
            expr(f"avg(double(pm2_5 > {pm2_5_limit})) AS high_share"),
        )
    )


def summarise_by_weather_code(matched_df: DataFrame) -> DataFrame:
    """Compute the network-wide mean, exact median and exact 95th percentile per weather code and pollutant."""
    group_keys = ["weathercode", "pollutant"]
    valid_df = materialize(
        matched_df.filter("weathercode IS NOT NULL").select(
            "station_id", "weathercode", *POLLUTANTS
        )
    )
    station_counts_df = (
        valid_df.groupBy("weathercode", "station_id")
        .agg(*(expr(f"count({name}) > 0 AS {name}") for name in POLLUTANTS))
        .select("weathercode", unpivot_pollutants(POLLUTANTS, measured="{}"))
        .groupBy(*group_keys)
        .agg(expr("count_if(measured) AS stations"))
    )
    values_df = valid_df.select(
        "weathercode", unpivot_pollutants(POLLUTANTS, value="{}")
    ).filter("value IS NOT NULL")
    stats_df = (
        cumulative_counts(values_df.groupBy(*group_keys, "value").count(), group_keys)
        .groupBy(*group_keys)
        .agg(
            expr("sum(count) AS readings"),
            expr("sum(value * count) / sum(count) AS mean_value"),
            exact_percentile(50).alias("median_value"),
            exact_percentile(95).alias("p95_value"),
        )
    )
    summary_df = stats_df.join(station_counts_df, group_keys)
    return summary_df.select(
        *group_keys, "readings", "stations", "mean_value", "median_value", "p95_value"
    )
