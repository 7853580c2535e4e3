"""Random-hyperplane LSH tables (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

A random hyperplane separates two vectors with probability angle / pi. Each table hashes a vector to the sign bits of
its projections for a few hyperplanes, so similar vectors tend to share a bucket.

One row per vector and table would be many times larger than the vectors themselves. Tables are therefore grouped into
families of eight that share their first hyperplanes. The shared bits form the shuffle key, `region`, and one compact
row holds a vector's eight remaining codes. Each region's task builds the buckets and filters out chance collisions
using the Hamming distance of the other seven codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_set,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from airshed.llm.batches import combine_hashes, run_start_mask
from airshed.operators.frames import broadcast_if_small

MOST_BITS = 62
# Larger regions count as skewed and are salted across tasks, which emit all their rows for Spark to bucket.
CROWDED_REGION_ROWS = 1 << 16

_FAMILY_TABLES = 8
_CODE_BITS = 16
# A table has about 2^3 times as many buckets as there are vectors, so a region averages at most 2^13 vectors.
_SPARE_BITS = 3
# Fraction of pairs at the threshold that pass the Hamming distance filter; extra families recover the lost recall.
_PASSING_SHARE = 0.999
# Larger buckets skip the Hamming distance filter and are emitted in full.
_LARGEST_SCREENED_BUCKET = 64
_VECTORS_PER_PRODUCT = 512


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH tables of `bits` hyperplanes, enough for a pair at cosine `threshold` to collide with probability `recall`."""

    threshold: float
    recall: float
    bits: int
    seed: int = 0

    @property
    def code_bits(self) -> int:
        return min(self.bits, _CODE_BITS)

    @property
    def region_bits(self) -> int:
        return self.bits - self.code_bits

    @property
    def families(self) -> int:
        p_any_table = 1 - (1 - self._same_side**self.code_bits) ** _FAMILY_TABLES
        return min_trials_for_recall(
            self._same_side**self.region_bits * p_any_table * _PASSING_SHARE,
            self.recall,
        )

    @property
    def most_differences(self) -> int:
        """Maximum Hamming distance over a family's codes: a quantile of its binomial distribution at the threshold."""
        bits = _FAMILY_TABLES * self.code_bits
        p_match = self._same_side
        pmf = (
            math.comb(bits, k) * (1 - p_match) ** k * p_match ** (bits - k)
            for k in range(bits + 1)
        )
        return sum(cdf < _PASSING_SHARE for cdf in accumulate(pmf))

    @property
    def _same_side(self) -> float:
        return 1 - math.acos(self.threshold) / math.pi


def choose_hash_bits(num_vectors: int) -> int:
    """Return the number of hyperplanes per table that keeps buckets small for `num_vectors` unrelated vectors."""
    return min(max(num_vectors.bit_length() + _SPARE_BITS, _CODE_BITS), MOST_BITS)


def min_trials_for_recall(p_success: float, recall: float) -> int:
    """Return the minimum number of independent trials for at least one to succeed with probability `recall`."""
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-p_success)) if p_success < 1 else 1
    )


def compute_bucket_keys(vectors: DataFrame, tables: HyperplaneLsh) -> DataFrame:
    """Return each `owner` that may have a match, with the `keys` of its candidate buckets.

    `vectors` must have a finite, non-zero `value` and its hash as `owner`. Duplicates are allowed.
    """
    schema = "owner bigint, region bigint, low bigint, high bigint"
    signatures = vectors.select("owner", "value").mapInArrow(
        partial(_compute_family_codes, tables), schema
    )
    salt_counts = signatures.groupBy("region").agg(
        ceil(count("*") / CROWDED_REGION_ROWS).alias("parts")
    )
    skewed_regions = broadcast_if_small(salt_counts.filter("parts > 1"), lit(32))
    max_distance = tables.most_differences

    def build_buckets(rows: pa.Table) -> pa.Table:
        return _build_region_buckets(rows, max_distance)

    # A skewed region's rows get the same keys in any part, so duplicates can be salted by their input partition.
    salt = pmod(xxhash64("owner", spark_partition_id()), "parts")
    salted = (
        signatures.join(skewed_regions, "region", "left")
        .withColumn("part", salt)
        .drop("parts")
    )
    entries = salted.groupBy("region", "part").applyInArrow(
        build_buckets, "owner bigint, key bigint"
    )
    return entries.groupBy("owner").agg(collect_set("key").alias("keys"))


def _compute_family_codes(
    tables: HyperplaneLsh, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector and family, with eight codes in `low` and `high`. All tasks use the same hyperplanes."""
    num_families = tables.families
    region_bits = tables.region_bits
    family_bits = region_bits + _FAMILY_TABLES * tables.code_bits

    @cache
    def sample_planes_and_salts(dim: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([tables.seed, dim])
        return rng.standard_normal((dim, num_families * family_bits)), rng.integers(
            0, 2**64, num_families, np.uint64
        )

    for batch in batches:
        distinct = batch.take(
            np.unique(batch["owner"].to_numpy(), return_index=True)[1]
        )
        dims = pc.list_value_length(distinct["value"])
        for dim in dims.unique().to_pylist():
            planes, family_salts = sample_planes_and_salts(dim)
            for chunk in pa.table(distinct.filter(pc.equal(dims, dim))).to_batches(
                _VECTORS_PER_PRODUCT
            ):
                matrix = rescale_rows(
                    chunk["value"].flatten().to_numpy().reshape(-1, dim)
                )
                signs = (matrix @ planes > 0).reshape(-1, family_bits)
                regions = combine_hashes(
                    np.tile(family_salts, len(chunk)),
                    _pack_bits(signs[:, :region_bits], np.uint64),
                )
                codes = _pack_bits(
                    signs[:, region_bits:].reshape(-1, tables.code_bits), np.uint16
                )
                low, high = codes.view(np.int64).reshape(-1, 2).T
                vector_ids = np.repeat(chunk["owner"].to_numpy(), num_families)
                yield pa.record_batch(
                    {
                        "owner": vector_ids,
                        "region": regions.view(np.int64),
                        "low": low,
                        "high": high,
                    }
                )


def _build_region_buckets(rows: pa.Table, max_distance: int) -> pa.Table:
    """Return the (`owner`, `key`) bucket entries for one region, or for one `part` of a skewed region.

    In an unsalted region, each key is derived from the bucket's members, so vectors that collide in many tables get
    only one key.
    """
    vector_ids, first_indices = np.unique(
        rows["owner"].to_numpy().view(np.uint64), return_index=True
    )
    signatures = np.column_stack(
        [rows["low"].to_numpy(), rows["high"].to_numpy()]
    ).view(np.uint64)[first_indices]
    region = rows["region"].to_numpy()[:1].view(np.uint64)
    entries = []
    for table_index, codes in enumerate(signatures.view(np.uint16).T):
        if rows["part"][0].is_valid:
            members = vector_ids
            keys = combine_hashes(
                region, codes.astype(np.uint64) * _FAMILY_TABLES + table_index
            )
        else:
            candidates = _find_candidate_rows(codes, signatures, max_distance)
            members = vector_ids[candidates]
            is_bucket_start = run_start_mask(codes[candidates])
            keys = np.bitwise_xor.reduceat(members, np.flatnonzero(is_bucket_start))[
                np.cumsum(is_bucket_start) - 1
            ]
        entries.append(
            pa.table({"owner": members.view(np.int64), "key": keys.view(np.int64)})
        )
    return pa.concat_tables(entries)


def _find_candidate_rows(
    codes: np.ndarray, signatures: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of candidate rows, ordered by bucket.

    A row qualifies if its bucket is oversized or holds another signature within Hamming distance `max_distance`.
    """
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    signatures = signatures[order]
    bucket_ends = codes.searchsorted(codes, "right")
    is_candidate = bucket_ends - codes.searchsorted(codes) > _LARGEST_SCREENED_BUCKET
    rows, offset = np.flatnonzero(~is_candidate), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matches = rows[
            np.bitwise_count(signatures[rows] ^ signatures[rows + offset]).sum(axis=1)
            <= max_distance
        ]
        is_candidate[matches] = is_candidate[matches + offset] = True
        offset += 1
    return order[is_candidate]


def _pack_bits(bits: np.ndarray, kind: type[np.unsignedinteger]) -> np.ndarray:
    """Pack each row of bits into one unsigned integer of dtype `kind`."""
    padded = np.zeros((len(bits), np.iinfo(kind).bits), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, bitorder="little").view(kind)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 so squares do not overflow or underflow. Powers of two keep this exact."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
