"""Per-sensor quality checks (missing hours, stuck values and spikes) and interpolation of short gaps.

The time series functions take readings: one row per station and `instant`, with a column per pollutant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    struct,
)
from pyspark.sql.window import WindowSpec

from airshed.functions.times import HOUR
from airshed.functions.values import unpivot_pollutants
from airshed.operators.blocks import assign_time_blocks, assign_run_ids
from airshed.schemas import PARTICULATES, POLLUTANTS


def _block_window(*keys: str) -> WindowSpec:
    return Window.partitionBy("station_id", "block", *keys).orderBy("second")


def compute_data_capture(hourly_df: DataFrame, min_valid_hours: int = 18) -> DataFrame:
    """Count valid hours per station, date and pollutant, since the daily mean enforces no minimum coverage."""
    daily_df = hourly_df.groupBy("station_id", "date").agg(
        expr("int(count(*)) AS hours"),
        *(expr(f"int(count_if({name} >= 0)) AS valid_{name}") for name in POLLUTANTS),
        *(expr(f"int(count_if({name} < 0)) AS negative_{name}") for name in POLLUTANTS),
    )
    counts = unpivot_pollutants(
        POLLUTANTS, hours="hours", valid_hours="valid_{}", negative_hours="negative_{}"
    )
    return daily_df.select("station_id", "date", counts).selectExpr(
        "*", f"valid_hours >= {min_valid_hours} AS sufficient"
    )


def find_stuck_runs(
    readings_df: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    min_readings: int = 6,
    max_gap: int = HOUR,
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive equal values spaced at most `max_gap` seconds apart."""
    series_keys = ["station_id", "pollutant"]
    fragments_df = (
        _find_repeated_values(readings_df, pollutants, max_gap)
        .withColumn("fragment", count_if("opens").over(_block_window("pollutant")))
        .groupBy(*series_keys, "block", "fragment", "value")
        .agg(
            expr("min(instant) AS first_instant"),
            expr("max(instant) AS last_instant"),
            expr("count(*) AS readings"),
            expr("any(opens) AS opens"),
            expr("any(closes) AS closes"),
        )
        .filter(f"readings >= {min_readings} OR NOT (opens AND closes)")
    )
    return (
        assign_run_ids(
            fragments_df,
            series_keys,
            "first_instant",
            opens=col("opens"),
            closes=col("closes"),
        )
        .groupBy(*series_keys, "run")
        .agg(
            expr("min(first_instant) AS first_instant"),
            expr("max(last_instant) AS last_instant"),
            expr("sum(readings) AS readings"),
            expr("min(value) AS value"),
        )
        .filter(f"readings >= {min_readings}")
        .drop("run")
    )


def _find_repeated_values(
    readings_df: DataFrame, pollutants: Sequence[str], max_gap: int
) -> DataFrame:
    """Return values equal to the previous or next one, flagging each run's start (`opens`) and end (`closes`)."""
    row_struct = struct("second", *pollutants)
    neighbours_df = assign_time_blocks(
        readings_df, "instant", look_back=max_gap, look_ahead=max_gap
    ).withColumns(
        {
            "previous": lag(row_struct).over(_block_window()),
            "next": lead(row_struct).over(_block_window()),
        }
    )
    run_boundaries = unpivot_pollutants(
        pollutants,
        value="{}",
        opens="({0} = previous.{0} AND follows_closely) IS NOT TRUE",
        closes="({0} = next.{0} AND followed_closely) IS NOT TRUE",
    )
    return (
        neighbours_df.filter("at_home")
        .selectExpr(
            "*",
            f"second - previous.second <= {max_gap} AS follows_closely",
            f"next.second - second <= {max_gap} AS followed_closely",
        )
        .select("station_id", "block", "second", "instant", run_boundaries)
        .filter("NOT (opens AND closes)")
    )


def detect_spikes(
    readings_df: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    factor: float = 4.0,
    half_window: int = 3 * HOUR,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find values above `factor` times the lower median of the station's other values within `half_window` seconds.

    Only positive values are considered, and `factor` must be at least 1.
    """
    positive_df = readings_df.selectExpr(
        "station_id",
        "instant",
        "doc_id",
        *(f"if({name} > 0, {name}, NULL) AS {name}" for name in pollutants),
    )
    window = _block_window().rangeBetween(-half_window, half_window)
    windowed_df = assign_time_blocks(
        positive_df, "instant", look_back=half_window, look_ahead=half_window
    ).withColumns(
        {
            "around": collect_list(struct(*pollutants)).over(window),
            **{f"least_{name}": F.min(name).over(window) for name in pollutants},
        }
    )
    # Prefilter: few values exceed `factor` times the window minimum, and only those need a median.
    is_candidate = " OR ".join(
        f"{name} > {factor} * least_{name}" for name in pollutants
    )
    candidates_df = windowed_df.filter(f"at_home AND ({is_candidate})").select(
        "station_id",
        "instant",
        unpivot_pollutants(pollutants, doc_id="doc_id", value="{}", nearby="around.{}"),
    )
    # `nearby` includes the value itself. A spike sorts above the median, so it does not shift the median's index.
    return (
        candidates_df.withColumn("nearby", expr("sort_array(array_compact(nearby))"))
        .selectExpr(
            "*",
            "get(nearby, int(size(nearby) DIV 2 - 1)) AS baseline",
            "size(nearby) - 1 AS neighbours",
        )
        .filter(f"neighbours >= {min_neighbours} AND value > {factor} * baseline")
        .drop("nearby")
    )


def fill_gaps(
    readings_df: DataFrame,
    pollutants: Sequence[str] = PARTICULATES,
    max_gap: int = 6 * HOUR,
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap` seconds, in hourly steps from the start of each gap.

    The result holds each pollutant's observed values plus the interpolated ones, which are flagged as `filled`.
    """
    preceding = _block_window().rowsBetween(Window.unboundedPreceding, -1)
    points = {
        name: expr(f"if({name} IS NULL, NULL, struct(second, {name} AS value))")
        for name in pollutants
    }
    last_known = {
        f"before_{name}": last(point, ignorenulls=True).over(preceding)
        for name, point in points.items()
    }
    values_df = (
        assign_time_blocks(readings_df, "instant", look_back=max_gap)
        .withColumns(last_known)
        .filter("at_home")
        .select(
            "station_id",
            "second",
            unpivot_pollutants(pollutants, value="{}", before="before_{}"),
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", "second - before.second AS gap")
    )
    # Step 0 is the original reading; the other steps fill the preceding gap.
    steps_df = values_df.selectExpr(
        "*",
        f"explode(sequence(0L, if(gap <= {max_gap}, (gap - 1) DIV {HOUR}, 0L))) AS step",
    )
    return steps_df.selectExpr(
        "station_id",
        "pollutant",
        f"timestamp_seconds(if(step = 0, second, before.second + step * {HOUR})) AS instant",
        f"if(step = 0, value, before.value + (value - before.value) * try_divide(step * {HOUR}, gap)) AS value",
        "step > 0 AS filled",
    )
