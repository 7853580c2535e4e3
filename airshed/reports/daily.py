"""Reports over station-days, which have one row per station and date (see `sources.daily.station_days`)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    date_sub,
    dayofmonth,
    desc,
    expr,
    first,
    get,
    lit,
    month,
    row_number,
    struct,
    unix_date,
)

from airshed.functions.values import correlation, lower_median, unpivot_pollutants
from airshed.operators.frames import with_column_evaluated_once
from airshed.operators.latest import top_n_per_key
from airshed.schemas import AIR_MEASURES, DAILY_LIMITS, DAILY_WEATHER, POLLUTANTS

# Number of days per calendar year on which a daily limit may be exceeded.
ALLOWED_EXCEEDANCE_DAYS = 35


def summarise_periods(daily_df: DataFrame) -> DataFrame:
    """Compute monthly and yearly means and temperature extremes, per station and for the whole network.

    Every level is rolled up from monthly sums and counts, so all station-days are weighted equally.
    """
    mean_cols = (*AIR_MEASURES, "precipitation")
    temp_extremes = expr("max(temp_max) AS temp_max"), expr("min(temp_min) AS temp_min")
    monthly_df = daily_df.groupBy(
        "station_id", expr("trunc(date, 'month') AS month")
    ).agg(
        expr("count(*) AS days"),
        *(
            expr(f"struct(sum({name}) AS total, count({name}) AS size) AS {name}")
            for name in mean_cols
        ),
        *temp_extremes,
    )
    levels_df = monthly_df.withColumnRenamed("station_id", "member").selectExpr(
        "*",
        """stack(4, 'station_month', member, month, 'station_year', member, trunc(month, 'year'),
                    'network_month', NULL, month, 'network_year', NULL, trunc(month, 'year'))
           AS (level, station_id, period_start)""",
    )
    mean_exprs = {
        name: expr(f"try_divide(sum({name}.total), sum({name}.size)) AS {name}")
        for name in mean_cols
    }
    return levels_df.groupBy("level", "station_id", "period_start").agg(
        expr("sum(days) AS days"),
        expr("count(DISTINCT member) AS stations"),
        *(mean_exprs[name] for name in AIR_MEASURES),
        *temp_extremes,
        mean_exprs["precipitation"],
    )


def count_limit_exceedances(
    daily_df: DataFrame, limits: Mapping[str, float] = DAILY_LIMITS
) -> DataFrame:
    """Count days above the daily limit per station, year and pollutant, and find when the allowance was exceeded.

    A group has at most 366 values, so it is safe to collect them into an array and sort it.
    """
    limit = create_map(*(lit(part) for entry in limits.items() for part in entry))[
        col("pollutant")
    ]
    return (
        daily_df.select(
            "station_id", "date", unpivot_pollutants(list(limits), value="{}")
        )
        .filter("value IS NOT NULL")
        .withColumn("exceeds", col("value") > limit)
        .groupBy("station_id", expr("year(date) AS year"), "pollutant")
        .agg(
            expr("int(count(*)) AS valid_days"),
            expr("avg(value) AS annual_mean"),
            expr("int(count_if(exceeds)) AS exceedance_days"),
            expr(
                f"get(sort_array(collect_list(if(exceeds, date, NULL))), {ALLOWED_EXCEEDANCE_DAYS}) AS breach_date"
            ),
            expr(
                f"get(sort_array(collect_list(value), false), {ALLOWED_EXCEEDANCE_DAYS}) AS value_36th"
            ),
        )
    )


def find_pollution_episodes(
    daily_df: DataFrame, limit: float = DAILY_LIMITS["pm10"], min_days: int = 2
) -> DataFrame:
    """Find each station's runs of consecutive days with pm10 above the limit, and summarise their peak and weather."""
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    episode_key = date_sub(
        "date", row_number().over(Window.partitionBy("station_id").orderBy("date"))
    )
    return (
        daily_df.filter(f"pm10 > {limit}")
        .withColumn("spell", episode_key)
        .groupBy("station_id", "spell")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("int(count(*)) AS days"),
            expr("avg(pm10) AS mean_pm10"),
            expr("max(pm10) AS peak_pm10"),
            expr("min_by(date, struct(-pm10, date)) AS peak_date"),
            expr("min(temp_min) AS temp_min"),
            expr("sum(precipitation) AS precipitation"),
        )
        .filter(f"days >= {min_days}")
        .drop("spell")
    )


def compute_weather_correlations(
    daily_df: DataFrame, max_lag_days: int = 2, min_pairs: int = 3
) -> DataFrame:
    """Compute Pearson correlations per station, pollutant and weather measure, lagging weather 0 to `max_lag_days`."""
    window = Window.partitionBy("station_id").orderBy(unix_date("date"))
    weather = array(*DAILY_WEATHER)
    lagged_weather = (
        first(weather).over(window.rangeBetween(-lag, -lag))
        for lag in range(1, max_lag_days + 1)
    )
    # Each day's combinations are aggregated by index in the task that explodes them; names are looked up at the end.
    pairs_df = (
        daily_df.withColumn("lagged", array(weather, *lagged_weather))
        .selectExpr(
            "station_id",
            "lagged",
            f"posexplode(array({', '.join(POLLUTANTS)})) AS (pollutant, x)",
        )
        .selectExpr(
            "station_id", "pollutant", "x", "posexplode(lagged) AS (lag_days, earlier)"
        )
        .selectExpr(
            "station_id",
            "pollutant",
            "x",
            "lag_days",
            "posexplode(earlier) AS (weather, y)",
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    names_by_column = {"pollutant": POLLUTANTS, "weather": DAILY_WEATHER}
    return (
        pairs_df.groupBy("station_id", "pollutant", "weather", "lag_days")
        .agg(expr("count(*) AS pairs"), correlation("x", "y").alias("correlation"))
        .filter(f"pairs >= {min_pairs}")
        .withColumns(
            {
                column: get(lit(list(names)), column)
                for column, names in names_by_column.items()
            }
        )
    )


def rank_stations_by_month(
    daily_df: DataFrame, stations_df: DataFrame, top_n: int = 10, min_days: int = 15
) -> DataFrame:
    """Return each month's `top_n` stations by mean pm2_5, among those with at least `min_days` values."""
    monthly_df = (
        daily_df.groupBy("station_id", expr("trunc(date, 'month') AS month"))
        .agg(
            expr("int(count(pm2_5)) AS days"),
            expr("round(avg(pm2_5), 6) AS mean_pm2_5"),
        )
        .filter(f"days >= {min_days}")
    )
    ranked_df = top_n_per_key(
        monthly_df, ["month"], [desc("mean_pm2_5"), "station_id"], top_n
    )
    joined_df = ranked_df.join(stations_df, "station_id", "left")
    return joined_df.select(
        "month", "position", "station_id", "name", "days", "mean_pm2_5"
    )


def compare_year_over_year(daily_df: DataFrame) -> DataFrame:
    """Compare each station's monthly pollutant means with those of the same calendar days one year earlier."""
    same_day_window = Window.partitionBy(
        "station_id", month("date"), dayofmonth("date")
    ).orderBy("date")
    return (
        daily_df.withColumn(
            "earlier", F.lag(struct("date", *POLLUTANTS)).over(same_day_window)
        )
        .filter("year(earlier.date) = year(date) - 1")
        .select(
            "station_id",
            "date",
            unpivot_pollutants(POLLUTANTS, now="{}", before="earlier.{}"),
        )
        .filter("now IS NOT NULL AND before IS NOT NULL")
        .groupBy("station_id", expr("trunc(date, 'month') AS month"), "pollutant")
        .agg(
            expr("int(count(*)) AS days"),
            expr("avg(now) AS mean_now"),
            expr("avg(before) AS mean_before"),
        )
        .selectExpr(
            "*", "if(mean_before > 0, try_divide(mean_now, mean_before), NULL) AS ratio"
        )
    )


def compute_weekly_trends(daily_df: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope of each station's weekly median pm2_5, which is robust to spikes and gaps.

    With only 52 weeks a year, the pairwise slopes are computed within one row per station and never shuffled.
    """
    weekly_medians_df = (
        daily_df.filter("pm2_5 IS NOT NULL")
        # The Unix epoch was a Thursday, so adding 3 makes weeks start on Monday.
        .groupBy("station_id", expr("floor((unix_date(date) + 3) / 7) AS week"))
        .agg(lower_median("collect_list(pm2_5)").alias("level"))
        .groupBy("station_id")
        .agg(expr("collect_list(struct(week, level)) AS levels"))
        .filter("size(levels) >= 2")
    )
    slopes = expr(
        """sort_array(flatten(transform(levels, (one, i) ->
               transform(slice(levels, 1, i), other -> (one.level - other.level) / (one.week - other.week)))))"""
    )
    return with_column_evaluated_once(weekly_medians_df, "slopes", slopes).selectExpr(
        "station_id",
        "size(levels) AS weeks",
        "(slopes[int((size(slopes) - 1) DIV 2)] + slopes[int(size(slopes) DIV 2)]) / 2 + 0 AS slope_per_week",
        "bigint(size(filter(slopes, slope -> slope > 0))) AS rising_pairs",
        "bigint(size(filter(slopes, slope -> slope < 0))) AS falling_pairs",
    )
