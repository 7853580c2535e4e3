"""Tests for the generic operators, checked against brute-force implementations."""

from bisect import bisect_left, bisect_right
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import expr

from airshed.operators.blocks import split_large_groups
from airshed.operators.components import label_components
from airshed.operators.frames import (
    join_group_aggregates,
    create_small_df,
    repartition_if_few_splits,
    with_column_evaluated_once,
)
from airshed.operators.latest import top_n_per_key, latest_per_key
from airshed.operators.ranks import cumulative_counts, exact_percentile, mean_rank
from airshed.operators.versions import build_version_history
from tests.brute_force import min_node_by_component
from tests.compare import get_physical_plan, collect_rows


@pytest.mark.parametrize("order", [["seq"], ["part", "seq"]])
def test_latest_per_key_returns_entire_row(spark, order):
    rows = [(1, 0, 1, 5.0), (1, 0, 2, None), (1, 0, 2, None), (None, 0, 3, 7.0)]
    df = create_small_df(spark, rows, "key bigint, part int, seq bigint, value double")
    latest_df = latest_per_key(df, ["key"], order, expr("count(*) AS copies"))
    assert collect_rows(latest_df, "key", "seq", "value", "copies") == [
        (1, 2, None, 3),
        (None, 3, 7.0, 1),
    ]


def test_latest_and_top_n_reduce_rows_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "partial_max_by" in get_physical_plan(latest_per_key(df, ["key"], ["id"]))
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_key(df, ["key"], ["id"], 3)
    )


def test_column_evaluated_once_is_not_recomputed_by_filter(spark):
    df = with_column_evaluated_once(
        spark.range(3), "digest", expr("sha2(string(id), 256)")
    ).filter("digest > '5'")
    assert get_physical_plan(df).count("sha2") == 1


def test_join_group_aggregates_uses_skew_join_for_hot_key(spark, settings):
    settings(
        autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 1, id % 500) AS key"
    )
    joined_df = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_repartitions_only_scans_with_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_few_splits(
            spark.range(0, 100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_few_splits(spark.range(0, 100, numPartitions=cores), "id")
    )


def test_splits_only_large_groups_and_preserves_order(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key", "id")
    rows = collect_rows(
        split_large_groups(df, ["key"], ["id"], piece_rows=100), "id", "key", "piece"
    )
    hot_key_pieces = [piece for _, key, piece in rows if key == -1]
    assert len(rows) == 3000 and all(
        piece is None for _, key, piece in rows if key != -1
    )
    assert (
        hot_key_pieces == sorted(hot_key_pieces)
        and max(map(hot_key_pieces.count, hot_key_pieces)) <= 200
    )


@pytest.mark.parametrize("piece_rows", [7, 60, 10_000])
def test_version_history_is_independent_of_split_size(spark, piece_rows):
    rng = Random(piece_rows)
    rows = []
    for key, (size, change_rate) in enumerate(
        [(1, 0), (5, 0.5), (100, 0), (100, 0.04), (100, 0.9)]
    ):
        value = None
        for time in sorted(rng.choices(range(20), k=size)):
            value = (
                rng.choice([None, 1.0, 2.0]) if rng.random() < change_rate else value
            )
            rows.append((key, time, len(rows), value))
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], n, len(run), run[0][1], end)
            for n, (run, end) in enumerate(zip(runs, end_times), start=1)
        ]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "key int, time int, seq int, value double"
    )
    assert (
        collect_rows(
            build_version_history(df, ["key"], "time", "seq", ["value"], piece_rows)
        )
        == expected
    )


def test_ranks_and_percentiles_are_exact(spark):
    rng = Random(3)
    values = sorted(
        [round(rng.gauss(0, 30), 1) for _ in range(997)]
        + [0.0, 1e300, -1e300, 5.0001, 5.0002, 5.0002]
    )
    values_df = create_small_df(
        spark, [(1, value) for value in values] + [(2, 4.0)], "key int, value double"
    )
    cumulative_df = cumulative_counts(
        values_df.groupBy("key", "value").count(), ["key"]
    )
    expected_ranks = {
        value: (bisect_left(values, value) + bisect_right(values, value) + 1) / 2
        for value in values
    }
    assert (
        dict(collect_rows(cumulative_df.filter("key = 1").select("value", mean_rank())))
        == expected_ranks
    )
    percentiles_df = cumulative_df.groupBy("key").agg(
        exact_percentile(50), exact_percentile(95), exact_percentile(100)
    )
    assert collect_rows(percentiles_df) == [
        (1, values[501], values[952], 1e300),
        (2, 4.0, 4.0, 4.0),
    ]


def test_labels_chain_and_star_components_across_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled="false")
    rng = Random(5)
    nodes = rng.sample(range(-(10**15), 10**15), 1500)
    chain = nodes[:600]
    spokes = nodes[600:1000]
    sparse = nodes[1000:]
    edges = [*zip(chain, chain[1:]), *((spokes[0], spoke) for spoke in spokes)]
    edges += [tuple(rng.choices(sparse, k=2)) for _ in range(300)] * 2
    components_df = label_components(
        create_small_df(spark, [(node,) for node in nodes], "node bigint"),
        create_small_df(spark, edges, "node bigint, other bigint"),
    )
    assert dict(collect_rows(components_df)) == min_node_by_component(nodes, edges)


def test_nodes_without_edges_are_their_own_components(spark):
    components_df = label_components(
        spark.range(2).toDF("node"),
        create_small_df(spark, [], "node bigint, other bigint"),
    )
    assert collect_rows(components_df) == [(0, 0), (1, 1)]
