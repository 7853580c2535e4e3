"""Tests for proximity searches, checked against brute-force pairwise distances."""

from random import Random

import numpy as np
import pytest

from airshed.geo.borrowed_weather import (
    impute_weather_from_neighbours,
    find_candidate_donors,
)
from airshed.geo.expected_sql import WEATHER_FROM_NEIGHBOUR_SQL
from airshed.operators import proximity
from airshed.operators.frames import create_small_df
from airshed.operators.proximity import ProximityIndex, nearest_neighbours
from airshed.sources.tables import read_tables
from tests.brute_force import min_node_by_component, haversine_metres
from tests.compare import assert_matches_sql, collect_rows


@pytest.fixture(scope="module")
def places():
    """Return coordinates with a dense cluster, duplicates, near ties, both poles, the antimeridian and isolated points."""
    rng = Random(11)
    uniform = rng.uniform
    coords = [(uniform(48.75, 48.95), uniform(2.2, 2.5)) for _ in range(250)] + [
        (48.85, 2.35)
    ] * 120
    coords += [(uniform(10, 10.00002), uniform(10, 10.00002)) for _ in range(30)]
    coords += [
        (sign * uniform(89.85, 90), uniform(-180, 180)) for sign in (1, -1) * 15
    ] + [(90.0, 0.0), (90.0, 99.0)]
    coords += [
        (uniform(-0.2, 0.2), sign * uniform(179.8, 180)) for sign in (1, -1) * 20
    ]
    coords += [(uniform(-90, 90), uniform(-180, 180)) for _ in range(25)] + [
        (-30 + 0.0899 * n, 20.0) for n in range(30)
    ]
    return dict(enumerate(rng.sample(coords, len(coords)), start=-10))


@pytest.fixture(scope="module")
def by_distance(places):
    return {
        node: sorted(
            (haversine_metres(coords, other_coords), other)
            for other, other_coords in places.items()
            if other != node
        )
        for node, coords in places.items()
    }


def points(spark, places):
    rows = [(node, *coords, node % 2) for node, coords in places.items()]
    return create_small_df(
        spark, rows, "node bigint, latitude double, longitude double, layer int"
    )


@pytest.mark.parametrize(("count", "within_m"), [(5, None), (1, None), (12, 25_000)])
def test_nearest_neighbours(spark, places, by_distance, count, within_m):
    expected = [
        (node, rank, other, distance)
        for node, neighbours in by_distance.items()
        for rank, (distance, other) in enumerate(neighbours[:count], start=1)
        if within_m is None or distance <= within_m
    ]
    assert (
        collect_rows(nearest_neighbours(points(spark, places), count, within_m))
        == expected
    )


def test_nearest_neighbours_with_fewer_points_than_requested(spark):
    antipodes_df = points(spark, {1: (0.0, 0.0), 2: (0.0, 180.0)})
    assert collect_rows(nearest_neighbours(antipodes_df, 5)) == [
        (1, 1, 2, 20_015_087),
        (2, 1, 1, 20_015_087),
    ]
    assert collect_rows(nearest_neighbours(antipodes_df.limit(1), 5)) == []


@pytest.mark.parametrize(("by", "tile_sites"), [([], 64), (["layer"], 3)])
def test_proximity_index_link_counts_and_components_match_brute_force(
    spark, places, by_distance, by, tile_sites
):
    adjacency = {
        node: [
            other
            for distance, other in neighbours
            if distance <= 10_000 and not (by and (node - other) % 2)
        ]
        for node, neighbours in by_distance.items()
    }
    all_edges = [
        (node, other) for node, neighbours in adjacency.items() for other in neighbours
    ]
    index = ProximityIndex(points(spark, places), 10_000, by, tile_sites)
    edges = collect_rows(index.edges())
    assert dict(collect_rows(index.link_counts())) == {
        node: len(neighbours) for node, neighbours in adjacency.items()
    }
    assert min_node_by_component(places, edges) == min_node_by_component(
        places, all_edges
    )
    assert len(edges) < len(all_edges) / 10
    index_without_counts = ProximityIndex(
        points(spark, places), 10_000, by, tile_sites, count_links=False
    )
    assert min_node_by_component(
        places, collect_rows(index_without_counts.edges())
    ) == min_node_by_component(places, all_edges)


def test_site_comparisons_grow_subquadratically_with_density(spark, monkeypatch):
    closer_than = proximity._closer_than
    comparison_counts = []
    for num_stations in (10_000, 20_000):
        accumulator = spark.sparkContext.accumulator(0)

        def counting_closer_than(left, right, threshold, accumulator=accumulator):
            accumulator.add(len(left) * left.shape[1] * right.shape[1])
            return closer_than(left, right, threshold)

        monkeypatch.setattr(proximity, "_closer_than", counting_closer_than)
        coord_exprs = "48 + rand(1) / 5 AS latitude", "rand(99) / 3 AS longitude"
        stations_df = spark.range(num_stations, numPartitions=8).selectExpr(
            "id AS node", *coord_exprs
        )
        ProximityIndex(stations_df, 10_000)
        comparison_counts.append(accumulator.value)
    assert comparison_counts[0] < comparison_counts[1] < 3 * comparison_counts[0]


def test_donor_search_prunes_candidates_when_half_of_dense_cluster_lacks_weather(spark):
    rng = np.random.default_rng(1)
    halves = (
        rng.uniform((48, west), (48.2, west + 0.15), (3000, 2)) for west in (0, 0.15)
    )
    recipients, donors = (dict(enumerate(half.tolist())) for half in halves)
    recipients_df = points(spark, recipients).selectExpr(
        "node", "latitude", "longitude", "0 AS slot", "5 AS second"
    )
    donors_df = points(spark, donors).selectExpr(
        "node AS neighbour_id",
        "latitude",
        "longitude",
        "0 AS slot",
        "9 * layer AS covers_until",
        "99 AS covers_from",
    )
    candidate_pairs = set(
        collect_rows(
            find_candidate_donors(recipients_df, donors_df), "node", "neighbour_id"
        )
    )
    assert len(candidate_pairs) < 3 * len(recipients)
    for node in range(100):
        assert (
            node,
            min(
                range(1, 3000, 2),
                key=lambda other: haversine_metres(recipients[node], donors[other]),
            ),
        ) in candidate_pairs


def test_weather_imputation_is_independent_of_shortlist_size(spark, awkward_data):
    tables = read_tables(
        spark, awkward_data, "air_current", "weather_current", "stations"
    )
    assert_matches_sql(
        impute_weather_from_neighbours(*tables, shortlist=1),
        awkward_data,
        WEATHER_FROM_NEIGHBOUR_SQL,
    )
