"""Reports over hourly air quality data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, greatest, when

from airshed.functions.times import HOUR
from airshed.functions.values import mean_columns, unpivot_pollutants
from airshed.operators.blocks import assign_time_blocks
from airshed.operators.latest import latest_per_key
from airshed.schemas import DAY_KEY, INDEX_BANDS, INDEX_CONCENTRATIONS
from airshed.sources.history import hourly_air

PROFILE_POLLUTANTS = ("pm2_5", "nitrogen_dioxide", "ozone")
_BANDS = (*INDEX_BANDS, "extreme", "unknown")


def compute_ozone_peaks(
    readings_df: DataFrame, window_hours: int = 8, min_values: int = 6
) -> DataFrame:
    """Compute the maximum rolling ozone mean per station and local date, over the windows ending on that date.

    Each reading ends a window of `window_hours` elapsed hours, which is valid if it has at least `min_values` values.
    """
    look_back = window_hours * HOUR - 1
    window = (
        Window.partitionBy("station_id", "block")
        .orderBy("second")
        .rangeBetween(-look_back, 0)
    )
    rolling_mean = when(
        count("ozone").over(window) >= min_values, avg("ozone").over(window)
    )
    return (
        assign_time_blocks(readings_df, "instant", look_back=look_back)
        .withColumn("mean", rolling_mean)
        .filter("at_home")
        .groupBy("station_id", expr("CAST(local_time AS DATE) AS date"))
        .agg(
            expr("int(count(mean)) AS windows"),
            expr(f"max(mean) AS max_{window_hours}h"),
        )
    )


def count_band_hours(air_history_df: DataFrame) -> DataFrame:
    """Compute the number and share of hours in each AQI band per station and month."""
    # Pivoting bands to columns gives one row per document and day, so the latest can be selected without a join.
    count_cols = [f"{name}_hours" for name in _BANDS]
    per_document_df = (
        hourly_air(air_history_df, ["european_aqi"])
        .filter("time IS NOT NULL")
        .withColumn("band", _band_number(col("european_aqi")))
        .groupBy("station_id", expr("CAST(time AS DATE) AS date"), "doc_id")
        .agg(
            *(
                expr(f"count_if(band = {band_index}) AS {column}")
                for band_index, column in enumerate(count_cols)
            )
        )
    )
    monthly_df = (
        latest_per_key(per_document_df, DAY_KEY, ["doc_id"])
        .groupBy("station_id", expr("trunc(date, 'month') AS month"))
        .agg(*(expr(f"sum({column}) AS {column}") for column in count_cols))
        .withColumn("all_hours", expr(" + ".join(count_cols)))
    )
    band_cols = [col(column).alias(name) for name, column in zip(_BANDS, count_cols)]
    return (
        monthly_df.unpivot(
            ["station_id", "month", "all_hours"], band_cols, "band", "hours"
        )
        .filter("hours > 0")
        .selectExpr(
            "station_id", "month", "band", "hours", "hours / all_hours AS share"
        )
    )


def _band_number(aqi: Column) -> Column:
    """Map an AQI value to the position of its band in `_BANDS`."""
    band_index = when(aqi.isNull() | (aqi < 0), _BANDS.index("unknown"))
    for name, upper_bound in INDEX_BANDS.items():
        band_index = band_index.when(aqi <= upper_bound, _BANDS.index(name))
    return band_index.otherwise(_BANDS.index("extreme"))


def compute_dominant_pollutant_shares(readings_df: DataFrame) -> DataFrame:
    """Compute the number and share of AQI readings in which each pollutant is dominant, per station and local month.

    A pollutant is dominant if its sub-index equals the stored AQI and no other sub-index is higher. Tied pollutants
    all count, so shares can sum to more than 1. Readings with no dominant pollutant, for example because a value is
    missing or faulty, are counted as `unexplained`.
    """
    pollutants = list(INDEX_CONCENTRATIONS)
    monthly_df = (
        readings_df.filter("european_aqi IS NOT NULL")
        .withColumns({name: _pollutant_sub_index(name) for name in pollutants})
        .withColumn("explained", greatest(*pollutants).eqNullSafe(col("european_aqi")))
        .groupBy(
            "station_id", expr("trunc(CAST(local_time AS DATE), 'month') AS month")
        )
        .agg(
            expr("count(*) AS rated"),
            expr("count_if(NOT explained) AS unexplained"),
            *(
                expr(f"count_if(explained AND {name} = european_aqi) AS {name}")
                for name in pollutants
            ),
        )
    )
    counts = unpivot_pollutants(
        [*pollutants, "unexplained"], readings="{}", share="{} / rated"
    )
    return monthly_df.select("station_id", "month", counts).filter("readings > 0")


def _pollutant_sub_index(pollutant: str) -> Column:
    """Return the rounded AQI sub-index, linearly interpolated within each band and extrapolated beyond the last."""
    breakpoints = zip((0, *INDEX_CONCENTRATIONS[pollutant]), (0, *INDEX_BANDS.values()))
    cases = [
        f"WHEN {pollutant} >= {low} THEN {aqi_low} + ({pollutant} - {low}) * {aqi_high - aqi_low} / {high - low}"
        for (low, aqi_low), (high, aqi_high) in pairwise(breakpoints)
    ]
    return expr(f"floor(CASE {' '.join(reversed(cases))} END + 0.5D)")


def compute_diurnal_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute each station's pollutant means by local hour, separately for weekdays and weekends."""
    return hourly_df.groupBy(
        "station_id", expr("weekday(date) >= 5 AS weekend"), "hour"
    ).agg(expr("count(*) AS readings"), *mean_columns(PROFILE_POLLUTANTS))
