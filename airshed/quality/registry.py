"""Cross-check the station registry against document metadata."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    desc,
    explode,
    expr,
    pandas_udf,
    trim,
    when,
    xxhash64,
)

from airshed.functions.sphere import POSITION_COLUMNS, has_valid_coordinates
from airshed.operators.frames import (
    join_null_safe,
    join_group_aggregates,
    get_shuffle_partitions,
)
from airshed.operators.latest import top_n_per_key, latest_per_key
from airshed.workspace import materialize

# `placed` is null for unregistered stations, and `documents` is null for stations that have not reported.
_STATION_PROBLEMS = {
    "unknown": "placed IS NULL",
    "silent": "documents IS NULL",
    "bad_position": "NOT placed",
    "shared_position": "shared",
    "no_zone": "placed IS NOT NULL AND coalesce(timezone, '') = ''",
    "zone_mismatch": "timezone != '' AND exists(stated_zones, stated -> stated != timezone)",
}


def envelopes(air_current: DataFrame, weather_current: DataFrame) -> DataFrame:
    """Union the metadata of air and weather polls, including their `source` and `units`."""
    common_cols = (
        "doc_id",
        "station_id",
        "captured_at",
        "latitude",
        "longitude",
        "timezone",
    )
    air = air_current.selectExpr(
        "'air' AS source", *common_cols, "current_units AS units"
    )
    return air.unionByName(
        weather_current.selectExpr(
            "'weather' AS source", *common_cols, "current_weather_units AS units"
        )
    )


def audit_stations(stations: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per station and `problem`, with the station's count of distinct `documents`.

    The problems are `unknown` (reporting but unregistered), `silent` (registered but not reporting), `bad_position`,
    `shared_position`, `no_zone` and `zone_mismatch` (a document's time zone differs from the registry).
    """
    # Min and max are sufficient: if any reported time zone differs from the registry, at least one of them does too.
    document_stats = (
        documents.groupBy("station_id", "source", "timezone")
        .agg(expr("count(DISTINCT doc_id) AS documents"))
        .groupBy("station_id")
        .agg(
            expr("sum(documents) AS documents"),
            expr("array(min(timezone), max(timezone)) AS stated_zones"),
        )
    )
    registered = stations.withColumn("placed", has_valid_coordinates())
    shared_positions = (
        registered.where("placed")
        .groupBy(*POSITION_COLUMNS)
        .agg(expr("count(*) > 1 AS shared"))
        .where("shared")
    )
    problems = array_compact(
        array(
            *(
                when(expr(predicate), name)
                for name, predicate in _STATION_PROBLEMS.items()
            )
        )
    )
    return (
        join_group_aggregates(registered, shared_positions, POSITION_COLUMNS, "left")
        .join(document_stats, "station_id", "full")
        .select(
            "station_id",
            explode(problems).alias("problem"),
            expr("coalesce(documents, 0) AS documents"),
        )
    )


def group_by_grid_point(documents: DataFrame) -> DataFrame:
    """Group stations by the latest grid point and time zone that each source returned for them.

    A single request for `fetch_station_id` covers the whole group.
    """
    grid_keys = ["source", *POSITION_COLUMNS, "timezone"]
    grid_points = (
        documents.where(has_valid_coordinates())
        .groupBy(*grid_keys, "station_id")
        .agg(expr("max(doc_id) AS doc_id"))
    )
    latest_points = latest_per_key(grid_points, ["source", "station_id"], ["doc_id"])
    groups = latest_points.groupBy(*grid_keys).agg(
        expr("count(*) AS group_size"), expr("min(station_id) AS fetch_station_id")
    )
    return join_null_safe(latest_points, groups, grid_keys).select(
        "source",
        "station_id",
        *POSITION_COLUMNS,
        "timezone",
        "group_size",
        "fetch_station_id",
    )


def find_unit_mismatches(documents: DataFrame) -> DataFrame:
    """Find stations whose unit for a variable differs from the most common unit for that source.

    Units are NFKC-normalised and trimmed before comparison, so the micro sign equals Greek mu.
    """
    station_units = materialize(_aggregate_units(documents))
    variable_keys = ["source", "variable"]
    unit_counts = station_units.groupBy(*variable_keys, "unit").agg(
        expr("sum(documents) AS votes")
    )
    most_common_units = top_n_per_key(
        unit_counts, variable_keys, [desc("votes"), "unit"], 1
    ).selectExpr(*variable_keys, "unit AS usual_unit")
    return (
        join_group_aggregates(station_units, most_common_units, variable_keys)
        .where("unit != usual_unit")
        .select(
            "source",
            "station_id",
            "variable",
            "unit",
            "usual_unit",
            "documents",
            "first_seen",
            "last_seen",
        )
    )


def _aggregate_units(documents: DataFrame) -> DataFrame:
    """Return the document count and first and last capture times per source, station, `variable` and `unit`."""
    # Each station has only a few distinct unit maps, so aggregate them before exploding their entries.
    return (
        _aggregate_unit_maps(documents)
        .selectExpr("*", "inline(entries) AS (variable, label)")
        .withColumn("unit", trim(pandas_udf(_normalise_nfkc, "string")("label")))
        .groupBy("source", "station_id", "variable", "unit")
        .agg(
            expr("sum(documents) AS documents"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
    )


def _aggregate_unit_maps(documents: DataFrame) -> DataFrame:
    """Return the document count and first and last capture times per source, station and non-null unit map `entries`.

    The distinct count holds one row per document in memory, so it groups by a hash instead of the much larger map.
    """
    group_keys = ["source", "station_id", "digest"]
    entries = expr(
        "map_entries(map_filter(units, (variable, label) -> label IS NOT NULL))"
    )
    hashed = documents.withColumn("entries", entries).withColumn(
        "digest", xxhash64("entries")
    )
    unit_maps = hashed.groupBy(*group_keys, "entries").agg(
        expr("min(captured_at) AS first_seen"), expr("max(captured_at) AS last_seen")
    )
    # Repartition explicitly: these rows compress so well that size-based scan or shuffle partitions would hold millions.
    repartitioned = hashed.repartition(
        get_shuffle_partitions(documents.sparkSession), *group_keys, "doc_id"
    )
    document_counts = repartitioned.groupBy(*group_keys).agg(
        expr("count(DISTINCT doc_id) AS documents")
    )
    return join_null_safe(unit_maps, document_counts, group_keys)


def _normalise_nfkc(labels: pd.Series) -> pd.Series:
    return labels.str.normalize("NFKC")
