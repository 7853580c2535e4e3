import math

import numpy as np
import pytest

from airshed.llm import linking, sign_tables
from airshed.llm.embedding_dedup import find_embedding_components
from airshed.llm.sign_tables import (
    HyperplaneLsh,
    compute_bucket_keys,
    min_trials_for_recall,
)
from airshed.operators.frames import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import brute_force_components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    ("bits", "region_rows"), [(None, sign_tables.CROWDED_REGION_ROWS), (20, 30)]
)
def test_link_counts_and_components_match_brute_force(
    spark, monkeypatch, bits, region_rows
):
    monkeypatch.setattr(sign_tables, "CROWDED_REGION_ROWS", region_rows)
    monkeypatch.setattr(linking, "BLOCK_NUMBERS", 8192)
    rng = np.random.default_rng(3)
    vectors = list(rng.standard_normal((100, 16)))
    vectors += [
        vector_at_cosine(rng, vectors[0], rng.uniform(0.95, 1)) for _ in range(120)
    ]
    vectors += [
        vector_at_cosine(rng, vectors[n], 0.95 + (-1) ** n * 1e-9) for n in range(1, 30)
    ]
    for _ in range(40):
        vectors.append(vector_at_cosine(rng, vectors[-1], 0.96))
    vectors += [vectors[5]] * 20
    ids = [*rng.permutation(len(vectors) - 2).tolist(), None, 7]
    unit_vectors = [vector / np.linalg.norm(vector) for vector in vectors]
    expected = brute_force_components(
        ids, lambda a, b: unit_vectors[a] @ unit_vectors[b] >= 0.95
    )

    df = create_small_df(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in zip(ids, vectors)],
        SCHEMA,
    )
    result = find_embedding_components(
        with_clashing_columns(df), recall=1 - 1e-9, bits=bits
    )
    assert_same_rows(
        collect_rows(result),
        [
            (i, n_links, min_id, i == min_id)
            for i, (min_id, n_links) in zip(ids, expected)
        ],
    )


def test_pairs_at_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(4)
    pairs = [
        (vector, vector_at_cosine(rng, vector, 0.9501))
        for vector in rng.standard_normal((1500, 64))
    ]
    rows = list(enumerate(vector.tolist() for pair in pairs for vector in pair))
    result = collect_rows(
        find_embedding_components(create_small_df(spark, rows, SCHEMA))
    )
    assert all(
        component == (vec_id - vec_id % 2 if n_links else vec_id)
        for vec_id, n_links, component, _ in result
    )
    assert sum(n_links for _, n_links, _, _ in result) >= 0.995 * len(rows)


@pytest.mark.parametrize("bits", [12, 16, 21])
def test_lsh_has_high_recall_and_few_false_positives_across_bit_widths(spark, bits):
    rng = np.random.default_rng(6)
    anchors, unrelated = rng.standard_normal((2, 1000, 64))
    vectors = [
        *anchors,
        *(vector_at_cosine(rng, vector, 0.95) for vector in anchors),
        *unrelated,
    ]
    ids = rng.integers(-(2**63), 2**63, len(vectors)).tolist()
    df = create_small_df(
        spark, list(zip(ids, map(list, vectors))), "owner bigint, value array<double>"
    )
    buckets = dict(compute_bucket_keys(df, HyperplaneLsh(0.95, 0.999, bits)).collect())

    n_collisions = sum(
        not set(buckets.get(a, ())).isdisjoint(buckets.get(b, ()))
        for a, b in zip(ids[:1000], ids[1000:])
    )
    assert n_collisions >= 995
    assert sum(vec_id in buckets for vec_id in ids[2000:]) <= 50


def test_zero_and_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [-0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf],
    ] * 2
    same_direction = [[1.0, 2.0], [1e300, 2e300], [1e-320, 2e-320]]
    rows = list(
        enumerate([*same_direction, [-1.0, -2.0], [1.0, 2.0, 0.0], *invalid])
    ) + [(None, None)]
    assert collect_rows(
        find_embedding_components(create_small_df(spark, rows, SCHEMA))
    ) == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
        *((vec_id, 0, vec_id, True) for vec_id, _ in rows[3:]),
    ]


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Blocks were compared.")

    monkeypatch.setattr(linking, "_links_between", fail_if_called)
    vectors = 1 + 1e-7 * np.random.default_rng(5).standard_normal((3000, 8))
    result = find_embedding_components(
        create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    )
    assert set(collect_rows(result, "n_links", "component_id")) == {(2999, 0)}


def test_empty_input_returns_no_rows_and_recall_is_validated(spark):
    assert (
        collect_rows(find_embedding_components(create_small_df(spark, [], SCHEMA)))
        == []
    )
    assert (
        min_trials_for_recall(0.5, recall=0.9) == 4
        and min_trials_for_recall(1.0, recall=0.9) == 1
    )
    with pytest.raises(ValueError, match="recall"):
        find_embedding_components(create_small_df(spark, [], SCHEMA), recall=1)
