"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

Exact duplicates are identified by digest and candidates by short hash codes (see `airshed.llm.sign_tables`), so only
vectors with a potential match are shuffled. Those are then compared exactly (see `airshed.llm.linking`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from airshed.llm.linking import build_distinct_nodes, link_nodes, find_shared_buckets
from airshed.llm.rows import release_shuffles
from airshed.llm.sign_tables import (
    MOST_BITS,
    HyperplaneLsh,
    choose_hash_bits,
    compute_bucket_keys,
    rescale_rows,
)
from airshed.operators.frames import broadcast_if_small
from airshed.workspace import materialize

# `array_contains` never returns false for an array containing a null, so such arrays are rejected too.
_IS_FINITE_NONZERO = """NOT array_contains(value, double('nan'))
    AND greatest(array_max(value), -array_min(value)) NOT IN (0, double('inf'))"""
_DIGEST = "struct(xxhash64(value) AS owner, xxhash64(1, value) AS rest)"


def find_embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    bits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher probability.
    Pairs below it are never linked. By default, `bits` per table is derived from the number of distinct vectors;
    increase it for embeddings concentrated in a narrow cone. The number of tables is derived from `recall` and `bits`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to it), `component_id`
    (the lowest id in its connected component) and `kept` (whether that is its own id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    lengths are never linked. Linking depends only on the vectors, so duplicate rows are linked to each other and get
    the same result. A component's id is null only if all its ids are null. Empty input returns no rows, and other
    columns are ignored.
    """
    if (
        not (0 < threshold <= 1 and 0 < recall < 1)
        or not 1 <= (1 if bits is None else bits) <= MOST_BITS
    ):
        raise ValueError(
            f"Threshold and recall must lie between 0 and 1, and bits between 1 and {MOST_BITS}."
        )
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS value"
    )
    valid_vectors = typed_vectors.filter(_IS_FINITE_NONZERO).withColumn(
        "digest", expr(_DIGEST)
    )
    digests = materialize(
        typed_vectors.selectExpr(
            "vec_id", f"if({_IS_FINITE_NONZERO}, {_DIGEST}, NULL) AS digest"
        )
    )
    nodes = build_distinct_nodes(
        digests.filter("digest IS NOT NULL"), "vec_id", "digest"
    )

    lsh = HyperplaneLsh(
        threshold, recall, bits or choose_hash_bits(nodes.count()), seed
    )
    bucket_keys = compute_bucket_keys(
        valid_vectors.select("digest.owner", "value"), lsh
    )
    candidates = materialize(
        nodes.withColumn("owner", col("digest.owner")).join(bucket_keys, "owner")
    )
    release_shuffles(vectors.sparkSession)
    candidate_nodes = broadcast_if_small(
        candidates.select("digest", "node", "copies"), lit(64)
    )
    candidate_vectors = materialize(
        valid_vectors.join(candidate_nodes, "digest")
        .select("node", "copies", "value")
        .dropDuplicates(["node"])
    )

    buckets = find_shared_buckets(
        candidates.select("node", explode("keys").alias("key"))
    )
    is_similar = partial(_cosine_at_least, threshold=threshold)
    # The epsilon prevents rounding error from placing a pair below the threshold in the same core.
    within_half_angle = partial(
        _cosine_at_least, threshold=math.cos(math.acos(threshold) / 2) + 1e-9
    )
    components = link_nodes(
        nodes, candidate_vectors, buckets, is_similar, within_half_angle
    )
    return (
        digests.join(components, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _cosine_at_least(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    lengths = np.array([len(vector) for vector in (*left, *right)])
    padded = np.zeros((len(lengths), lengths.max()))
    padded[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
        [*left, *right]
    )
    matrix, n_left = rescale_rows(padded), len(left)
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    cosines = (
        matrix[:n_left]
        @ matrix[n_left:].T
        / np.sqrt(np.outer(squared_norms[:n_left], squared_norms[n_left:]))
    )
    return (cosines >= threshold) & (lengths[:n_left, None] == lengths[n_left:])
