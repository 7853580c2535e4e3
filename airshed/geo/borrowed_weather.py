"""Impute missing weather for air readings from a neighbouring (donor) station.

Time is bucketed into slots the length of the weather tolerance. A station's weather coverage then fits in one small
row per slot, so checking for weather near a timestamp becomes an equi-join on station and slot. Weather values are
joined last, once each gap has a donor, and only for the slots that are needed.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, struct

from airshed.functions.sphere import (
    AXES,
    POSITION_COLUMNS,
    cartesian_coordinates,
    distance_m,
)
from airshed.geo.neighbours import (
    NEIGHBOURHOOD_M,
    find_nearest_neighbours,
    get_geolocated_stations,
)
from airshed.operators.asof import asof_join
from airshed.operators.frames import join_group_aggregates
from airshed.operators.latest import latest_per_key
from airshed.operators.proximity import bounding_box, squared_length
from airshed.schemas import SNAPSHOT_WEATHER
from airshed.sources.polls import (
    WEATHER_TOLERANCE,
    air_polls,
    weather_polls,
    deduplicate_polls,
)
from airshed.workspace import materialize, run_concurrently

_TOLERANCE_SECONDS = int(WEATHER_TOLERANCE.total_seconds())
_COVERAGE_CONDITION = "(second <= covers_until OR second >= covers_from)"
_GAP_KEYS = ["station_id", "instant"]
_NEAREST_NEIGHBOUR_SQL = "min(struct(distance_m, neighbour_id))"
_SEARCH_KEYS = [*POSITION_COLUMNS, "second"]
_CELL_SIDES_M = (32_768, 4096, 512, 64)
# Avoids pruning donors whose distances tie only after rounding to whole metres.
_DISTANCE_MARGIN_M = 2.0


def impute_weather_from_neighbours(
    air_current: DataFrame,
    weather_current: DataFrame,
    stations: DataFrame,
    shortlist: int = 8,
) -> DataFrame:
    """Impute weather from the nearest donor for air documents whose station has none within the time tolerance.

    The `shortlist` nearest stations resolve nearly every gap. The rest fall back to searching all stations in range
    that have weather at that time, so `shortlist` affects the cost but never the result. Documents without a donor
    are kept, with null weather columns.
    """
    weather = weather_polls(weather_current).filter("instant IS NOT NULL")
    coverage, neighbours = run_concurrently(
        stations.sparkSession,
        lambda: materialize(_compute_weather_coverage(weather)),
        lambda: materialize(
            find_nearest_neighbours(stations, shortlist, NEIGHBOURHOOD_M)
        ),
    )
    air_without_weather = materialize(_find_air_without_weather(air_current, coverage))
    donor_coverage = coverage.withColumnRenamed("station_id", "neighbour_id")
    shortlist_results = materialize(
        _find_neighbour_donors(
            air_without_weather.drop("doc_id").distinct(), neighbours, donor_coverage
        )
    )
    # With fewer than `shortlist` neighbours, every station in range has already been checked.
    unresolved = shortlist_results.filter(
        f"lender IS NULL AND neighbours = {shortlist}"
    )
    resolved = shortlist_results.filter("lender IS NOT NULL").select(
        *_GAP_KEYS, "lender"
    )
    donors = resolved.unionByName(
        materialize(_find_donors_in_range(unresolved, donor_coverage, stations))
    )
    return air_without_weather.join(
        _join_donor_weather(donors, weather), _GAP_KEYS, "left"
    ).select(
        "doc_id",
        *_GAP_KEYS,
        "weather_station_id",
        "weather_doc_id",
        "distance_m",
        *SNAPSHOT_WEATHER,
    )


def _with_time_buckets(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "unix_seconds(instant) AS second",
        f"floor(unix_seconds(instant) / {_TOLERANCE_SECONDS}) AS slot",
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`. Each task hashes only its partition of the distinct keys; `df` is the streamed side."""
    return join_group_aggregates(
        df, keys.distinct().hint("shuffle_hash"), keys.columns, "left_semi"
    )


def _compute_weather_coverage(weather: DataFrame) -> DataFrame:
    """Compute weather coverage per station and slot: the seconds up to `covers_until` and from `covers_from` onwards.

    A reading covers all of its own slot, the start of the next slot and the end of the previous one.
    """
    return (
        _with_time_buckets(weather)
        .groupBy("station_id", "slot")
        .agg(expr("min(second) AS first"), expr("max(second) AS last"))
        .selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        .groupBy("station_id", expr("slot + shift AS slot"))
        .agg(
            expr(
                f"max(last + {_TOLERANCE_SECONDS}) FILTER (WHERE shift >= 0) AS covers_until"
            ),
            expr(
                f"min(first - {_TOLERANCE_SECONDS}) FILTER (WHERE shift < 0) AS covers_from"
            ),
        )
    )


def _find_air_without_weather(air_current: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the deduplicated air documents that are not covered by their own station's weather."""
    air = _with_time_buckets(
        air_polls(air_current, [])
        .filter("instant IS NOT NULL")
        .select("doc_id", *_GAP_KEYS)
    )
    air_without_weather = air.join(
        coverage.hint("merge"), ["station_id", "slot"], "left"
    ).filter(f"{_COVERAGE_CONDITION} IS NOT TRUE")
    return deduplicate_polls(air_without_weather.select(*air.columns))


def _find_neighbour_donors(
    gaps: DataFrame, neighbours: DataFrame, donor_coverage: DataFrame
) -> DataFrame:
    """Return each gap with its station's neighbour count (`neighbours`) and the nearest that covers it (`lender`)."""
    return (
        gaps.join(neighbours, "station_id")
        .join(donor_coverage.hint("merge"), ["neighbour_id", "slot"], "left")
        .groupBy(*gaps.columns)
        .agg(
            expr(
                f"{_NEAREST_NEIGHBOUR_SQL} FILTER (WHERE {_COVERAGE_CONDITION}) AS lender"
            ),
            expr("count(*) AS neighbours"),
        )
    )


def _find_donors_in_range(
    gaps: DataFrame, donor_coverage: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find the nearest station in range that covers each gap. Co-located stations are deduplicated on both sides."""
    geolocated_stations = get_geolocated_stations(stations)
    geolocated_gaps = gaps.select(*_GAP_KEYS, "second", "slot").join(
        geolocated_stations, "station_id"
    )
    geolocated_coverage = (
        donor_coverage.join(gaps.select("slot").distinct(), "slot", "left_semi")
        .join(
            geolocated_stations.withColumnRenamed("station_id", "neighbour_id"),
            "neighbour_id",
        )
        .groupBy(*POSITION_COLUMNS, "slot", "covers_until", "covers_from")
        .agg(expr("min(neighbour_id) AS neighbour_id"))
    )
    nearest_donors = (
        find_candidate_donors(
            geolocated_gaps.drop("station_id").distinct(), geolocated_coverage
        )
        .withColumn(
            "distance_m",
            distance_m(*POSITION_COLUMNS, "lender_latitude", "lender_longitude"),
        )
        .filter(f"distance_m <= {NEIGHBOURHOOD_M}")
        .groupBy(*_SEARCH_KEYS)
        .agg(expr(f"{_NEAREST_NEIGHBOUR_SQL} AS lender"))
    )
    return join_group_aggregates(geolocated_gaps, nearest_donors, _SEARCH_KEYS).select(
        *_GAP_KEYS, "lender"
    )


def find_candidate_donors(
    query_points: DataFrame, donor_coverage: DataFrame
) -> DataFrame:
    """Join each query point to a small candidate set that contains its nearest donor, if one is in range.

    This is a branch-and-bound search over successively finer grids. For any cell with coverage at the query time, the
    far corner of its bounding box is an upper bound on the donor distance, so cells beyond that bound are pruned. Even
    in a dense area with a partial weather outage, a query point is compared with a few boxes instead of all stations.
    """

    def grid_cell(cell_size: int) -> Column:
        return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in AXES))

    probes = query_points.withColumns(
        {**cartesian_coordinates(), "bound": lit(NEIGHBOURHOOD_M + _DISTANCE_MARGIN_M)}
    )
    for axis in AXES:
        first_cell, last_cell = (
            f"floor(({axis} {sign} bound) / {_CELL_SIDES_M[0]})" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    probes = probes.withColumn(
        "cell", struct(*(col(f"cell_{axis}").alias(axis) for axis in AXES))
    )
    gridded_coverage = donor_coverage.withColumns(cartesian_coordinates()).withColumn(
        "cell", grid_cell(_CELL_SIDES_M[0])
    )
    nearby_coverage = materialize(
        _filter_by_keys(gridded_coverage, probes.select("slot", "cell")).drop("cell")
    )

    min_distance = expr(
        f"sqrt({squared_length('greatest(0D, low.{0} - {0}, {0} - high.{0})')})"
    )
    max_distance = expr(
        f"sqrt({squared_length('greatest({0} - low.{0}, high.{0} - {0})')})"
    )
    coverage_aggs = F.max("covers_until").alias("covers_until"), F.min(
        "covers_from"
    ).alias("covers_from")
    for cell_size, subcell_size in pairwise(_CELL_SIDES_M):
        boxes = nearby_coverage.groupBy(
            "slot",
            grid_cell(cell_size).alias("cell"),
            grid_cell(subcell_size).alias("part"),
        )
        probes = (
            probes.join(
                boxes.agg(*coverage_aggs, *bounding_box()).hint("merge"),
                ["slot", "cell"],
            )
            .filter(expr(_COVERAGE_CONDITION) & (min_distance <= col("bound")))
            .withColumn(
                "bound",
                least(
                    "bound",
                    F.min(max_distance).over(Window.partitionBy(*_SEARCH_KEYS))
                    + _DISTANCE_MARGIN_M,
                ),
            )
            .filter(min_distance <= col("bound"))
            .select(*query_points.columns, *AXES, "bound", col("part").alias("cell"))
        )
    donors = nearby_coverage.withColumn("cell", grid_cell(_CELL_SIDES_M[-1])).drop(
        *AXES
    )
    donors = donors.withColumnsRenamed(
        {name: f"lender_{name}" for name in POSITION_COLUMNS}
    )
    return probes.join(donors, ["slot", "cell"]).filter(_COVERAGE_CONDITION)


def _join_donor_weather(donors: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each gap to its donor's reading nearest in time, using the latest poll if several share a timestamp."""
    donor_slots = _with_time_buckets(donors).selectExpr(
        "lender.neighbour_id AS station_id",
        "explode(sequence(slot - 1, slot + 1)) AS slot",
    )
    polls = _filter_by_keys(_with_time_buckets(weather), donor_slots).selectExpr(
        "station_id AS weather_station_id",
        "instant",
        "doc_id AS weather_doc_id",
        *SNAPSHOT_WEATHER,
    )
    return asof_join(
        donors.selectExpr(
            *_GAP_KEYS, "lender.neighbour_id AS weather_station_id", "lender.distance_m"
        ),
        latest_per_key(polls, ["weather_station_id", "instant"], ["weather_doc_id"]),
        keys=["weather_station_id"],
        time="instant",
        tie_break="weather_doc_id",
        tolerance=WEATHER_TOLERANCE,
    )
