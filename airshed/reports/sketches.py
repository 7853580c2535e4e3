"""Network-wide approximate aggregates from mergeable sketches that tasks build independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.times import utc_date
from airshed.functions.values import unpivot_pollutants
from airshed.schemas import POLLUTANTS

# With 2^15 buckets a distinct count has a standard error of about 0.6 percent.
_HLL_LG_CONFIG_K = 15


def estimate_network_percentiles(
    readings_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each pollutant's p50, p90 and p98 per UTC day and for `all` days, within `rank_error`."""
    accuracy = round(1 / rank_error)
    counts = (f"count({name}) AS {name}_count" for name in POLLUTANTS)
    percentiles = (
        f"percentile_approx({name}, array(0.5, 0.9, 0.98), {accuracy}) AS {name}_levels"
        for name in POLLUTANTS
    )
    rollup_df = (
        readings_df.withColumn("day", utc_date("instant"))
        .rollup("day")
        .agg(*map(expr, (*counts, *percentiles)))
    )
    return (
        rollup_df.select(
            "day",
            unpivot_pollutants(POLLUTANTS, readings="{}_count", levels="{}_levels"),
        )
        .filter("readings > 0")
        .selectExpr(
            "pollutant",
            "coalesce(string(day), 'all') AS period",
            "readings",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p98",
        )
    )


def build_arrival_sketches(air_current_df: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of stations and observations per UTC capture date."""
    observation_hash = (
        "if(current.time IS NULL, NULL, xxhash64(station_id, current.time))"
    )
    return air_current_df.groupBy(utc_date("captured_at").alias("day")).agg(
        expr("count(*) AS row_count"),
        expr(f"hll_sketch_agg(station_id, {_HLL_LG_CONFIG_K}) AS stations"),
        expr(f"hll_sketch_agg({observation_hash}, {_HLL_LG_CONFIG_K}) AS observations"),
    )


def estimate_distinct_arrivals(
    sketches_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct station and observation counts per day and over the trailing `window_days`.

    Only the output of `build_arrival_sketches` is needed.
    """
    exploded_df = sketches_df.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    sketch_cols = ("stations", "observations")
    return (
        exploded_df.groupBy(expr("date_add(`day`, age) AS day"))
        .agg(
            expr("max(row_count) FILTER (WHERE age = 0) AS row_count"),
            *(
                expr(
                    f"max(hll_sketch_estimate({name})) FILTER (WHERE age = 0) AS {name}_1d"
                )
                for name in sketch_cols
            ),
            *(
                expr(
                    f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_{window_days}d"
                )
                for name in sketch_cols
            ),
        )
        .filter("row_count IS NOT NULL")
    )
