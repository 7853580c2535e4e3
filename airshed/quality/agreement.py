"""Measure agreement between overlapping air quality sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_diff, expr, struct, when

from airshed.functions.times import utc_date
from airshed.functions.values import correlation, mean_columns, unpivot_pollutants
from airshed.operators.asof import asof_join
from airshed.operators.frames import join_group_aggregates
from airshed.operators.latest import latest_per_key
from airshed.operators.ranks import cumulative_counts, mean_rank
from airshed.schemas import DAY_KEY, PARTICULATES, POLLUTANTS
from airshed.sources.daily import station_days
from airshed.sources.feed import feed_readings, unnest_forecasts
from airshed.sources.history import hourly_air, newest_air_days, newest_air_hours
from airshed.sources.polls import air_polls, air_readings, readings
from airshed.workspace import materialize

FORECAST_VARIABLES = ("o3", "pm10", "pm25")


def compare_polls_to_history(
    air_current: DataFrame, air_history: DataFrame
) -> DataFrame:
    """Compute error metrics for live polls against the hourly history fetched later, per station and pollutant."""
    pollutant_struct = f"struct({', '.join(POLLUTANTS)})"
    polls = readings(air_polls(air_current, POLLUTANTS), "local_time")
    polls = polls.selectExpr(
        "station_id", "local_time AS time", f"{pollutant_struct} AS polled"
    )
    history = newest_air_hours(air_history, POLLUTANTS).selectExpr(
        "station_id", "time", f"{pollutant_struct} AS fetched"
    )
    return (
        polls.join(history.hint("merge"), ["station_id", "time"])
        .select(
            "station_id",
            unpivot_pollutants(POLLUTANTS, difference="polled.{0} - fetched.{0}"),
        )
        .filter("difference IS NOT NULL")
        .groupBy("station_id", "pollutant")
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(difference != 0) AS revised"),
            expr("avg(difference) AS bias"),
            expr("sqrt(avg(difference * difference)) AS rmse"),
            expr("max(abs(difference)) AS max_difference"),
        )
    )


def summarise_revisions_by_age(air_history: DataFrame) -> DataFrame:
    """Summarise how refetched hourly values differ from their latest version, per pollutant and `age_days`.

    Age is measured from the reading's local date to the UTC date on which the earlier document was captured.
    """
    join_keys = ["station_id", "time"]
    versions = hourly_air(air_history, POLLUTANTS, keep=["captured_at"])
    latest = newest_air_hours(air_history, POLLUTANTS).select(
        *join_keys, struct("doc_id", *POLLUTANTS).alias("newest")
    )
    age_days = date_diff(utc_date("captured_at"), expr("CAST(time AS DATE)"))
    return (
        join_group_aggregates(versions, latest, join_keys)
        .filter("doc_id < newest.doc_id")
        .select(
            age_days.alias("age_days"),
            unpivot_pollutants(POLLUTANTS, change="abs(newest.{0} - {0})"),
        )
        .filter("change IS NOT NULL")
        .groupBy("pollutant", "age_days")
        .agg(
            expr("count(*) AS refetched"),
            expr("count_if(change > 0) AS revised"),
            expr("avg(change) AS mean_change"),
            expr("max(change) AS max_change"),
        )
    )


def correlate_feed_with_air(
    station_feed: DataFrame,
    air_current: DataFrame,
    tolerance: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Compute the Spearman correlation of the two providers' PM2.5 readings per station, matched by nearest time.

    Ranks are compared because one provider reports index points and the other concentrations. The coefficient is
    null if there are fewer than three pairs or either series is constant.
    """
    feed = (
        feed_readings(station_feed, ["pm25"])
        .filter("pm25 IS NOT NULL")
        .select("station_id", "instant", "pm25")
    )
    air = air_readings(air_current, ["pm2_5"]).select(
        "station_id", "instant", "doc_id", "pm2_5"
    )
    matched = asof_join(
        feed,
        air,
        keys=["station_id"],
        time="instant",
        tie_break="doc_id",
        tolerance=tolerance,
    )
    pairs = materialize(
        matched.filter("pm2_5 IS NOT NULL").select("station_id", "pm25", "pm2_5")
    )
    unpivoted = pairs.select(
        "station_id", unpivot_pollutants(["pm25", "pm2_5"], value="{}")
    )
    series_keys = ["station_id", "pollutant"]
    ranks = cumulative_counts(
        unpivoted.groupBy(*series_keys, "value").count(), series_keys
    )
    for name in ("pm25", "pm2_5"):
        provider_ranks = ranks.filter(f"pollutant = '{name}'").select(
            "station_id", col("value").alias(name), mean_rank().alias(f"{name}_rank")
        )
        pairs = pairs.join(provider_ranks, ["station_id", name])
    return pairs.groupBy("station_id").agg(
        expr("count(*) AS pairs"),
        when(expr("count(*) >= 3"), correlation("pm25_rank", "pm2_5_rank")).alias(
            "rank_correlation"
        ),
    )


def compute_forecast_errors(station_feed: DataFrame) -> DataFrame:
    """Score the feed's daily forecasts against its later observations, per variable and lead time.

    Only forecasts from each station's last poll of the day are used, to avoid overweighting frequently polled stations.
    """
    daily_feed = (
        feed_readings(station_feed, ["date", "forecasts", *FORECAST_VARIABLES])
        .groupBy(*DAY_KEY)
        .agg(
            expr("max(doc_id) AS doc_id"),
            expr("max_by(forecasts, doc_id) AS forecasts"),
            *mean_columns(FORECAST_VARIABLES),
        )
    )
    observed = daily_feed.select(
        *DAY_KEY, unpivot_pollutants(FORECAST_VARIABLES, observed="{}")
    ).filter("observed IS NOT NULL")
    observed = observed.withColumnsRenamed({"date": "day", "pollutant": "variable"})
    join_keys = ["station_id", "day", "variable"]
    forecast_entries = unnest_forecasts(daily_feed).filter(
        "lead_days >= 1 AND avg_value IS NOT NULL"
    )
    forecasts = latest_per_key(forecast_entries, [*join_keys, "lead_days"], ["pos"])
    return (
        forecasts.join(observed.hint("merge"), join_keys)
        .groupBy("variable", "lead_days")
        .agg(
            expr("count(*) AS pairs"),
            expr("avg(avg_value - observed) AS bias"),
            expr("avg(abs(avg_value - observed)) AS mae"),
        )
    )


def reconcile_daily_table(
    air_history: DataFrame, daily_warehouse: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compare recomputed daily particulate means with the warehouse, labelling each `agrees`, `differs` or `not_loaded`."""
    stored = station_days(daily_warehouse, PARTICULATES).select(
        *DAY_KEY, struct(*PARTICULATES).alias("loaded")
    )
    compared = (
        newest_air_days(air_history, PARTICULATES)
        .join(stored.hint("merge"), DAY_KEY, "left")
        .select(
            *DAY_KEY,
            "loaded",
            unpivot_pollutants(PARTICULATES, recomputed="{}", stored="loaded.{}"),
        )
    )
    verdict = expr(f"""CASE WHEN loaded IS NULL THEN 'not_loaded'
                 WHEN recomputed <=> stored OR round(abs(recomputed - stored), 6) <= {tolerance} THEN 'agrees'
                 ELSE 'differs' END""")
    return compared.withColumn("verdict", verdict).drop("loaded")
