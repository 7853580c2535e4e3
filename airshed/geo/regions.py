"""Connected-component clustering of stations into urban regions, and of exceedances into pollution events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airshed.geo.neighbours import NEIGHBOURHOOD_M, get_geolocated_stations
from airshed.operators.components import label_components
from airshed.operators.frames import join_group_aggregates
from airshed.operators.proximity import ProximityIndex
from airshed.schemas import DAILY_LIMITS, DAY_KEY
from airshed.workspace import materialize


def cluster_urban_regions(stations: DataFrame, radius_m: int = 10_000) -> DataFrame:
    """Cluster geolocated stations connected by hops of at most `radius_m`. A region's id is its lowest station id."""
    points = get_geolocated_stations(stations).withColumnRenamed("station_id", "node")
    index = ProximityIndex(points, radius_m)
    members = label_components(points.select("node"), index.edges())
    region_sizes = members.groupBy("component").agg(expr("count(*) AS region_size"))
    enriched = join_group_aggregates(
        members.join(index.link_counts(), "node"), region_sizes, ["component"]
    )
    return enriched.selectExpr(
        "node AS station_id", "component AS region_id", "region_size", "links"
    )


def detect_pollution_events(
    station_days: DataFrame,
    stations: DataFrame,
    limit: float = DAILY_LIMITS["pm10"],
    radius_m: int = NEIGHBOURHOOD_M,
) -> DataFrame:
    """Return the extent and peak of each connected component of station-days above the pm10 limit.

    Two exceedances are linked if they are at the same station on consecutive dates, or within `radius_m` on one date.
    """
    exceedances = station_days.filter(col("pm10") > limit).selectExpr(
        "row_id AS node", *DAY_KEY, "pm10"
    )
    exceedances = materialize(
        exceedances.join(get_geolocated_stations(stations), "station_id", "left")
    )
    previous_day = exceedances.selectExpr(
        "station_id", "date_add(date, 1) AS date", "node AS other"
    )
    temporal_edges = exceedances.join(previous_day.hint("merge"), DAY_KEY).select(
        "node", "other"
    )
    spatial_edges = ProximityIndex(
        exceedances.filter("latitude IS NOT NULL"),
        radius_m,
        by=["date"],
        count_links=False,
    ).edges()
    members = label_components(exceedances, temporal_edges.unionByName(spatial_edges))
    per_station = members.groupBy("component", "station_id").agg(
        expr("min(date) AS start_date"),
        expr("max(date) AS end_date"),
        expr("count(*) AS days"),
        expr("max(pm10) AS peak_pm10"),
    )
    events = per_station.groupBy("component").agg(
        expr("min(start_date) AS start_date"),
        expr("min_by(station_id, struct(start_date, station_id)) AS first_station_id"),
        expr("max(end_date) AS end_date"),
        expr("sum(days) AS station_days"),
        expr("count(*) AS stations"),
        expr("max(peak_pm10) AS peak_pm10"),
    )
    return events.drop("component")
