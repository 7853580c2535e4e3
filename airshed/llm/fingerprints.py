"""Bottom-k sketches of word shingles, as column expressions (Broder, "On the Resemblance and Containment of
Documents", 1997).

A sketch is the sorted array of the `k` smallest hashes of a text's distinct shingles, or all of them if there are
fewer. It is a uniform sample that is consistent across texts, so comparing two sketches estimates the texts' overlap.
The estimates are exact for texts with fewer than `k` shingles, and otherwise have a standard error of at most about
1 / sqrt(k). Sketches must be built with the same `k` to be compared or merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    dense_rank,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airshed.llm.words import ascii_lower, words
from airshed.operators.frames import with_column_evaluated_once

SKETCH_SIZE = 128
_SHINGLES_PER_PART = 2048
_MAX_HASH = 2**63 - 1


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_size: int = 5
) -> DataFrame:
    """Add each text's `sketch`, its hex-encoded `fingerprint`, and its `estimated_shingles`.

    The results depend only on the full text, so identical texts and duplicate rows get the same values regardless of
    id. A null, empty or blank text has an empty sketch and fingerprint. Empty input returns no rows. Other columns
    are passed through, unless they share a name with one of the three output columns.
    """
    sketched = with_column_evaluated_once(
        documents, "sketch", sketch_text(col("text"), k, shingle_size)
    )
    sketch = col("sketch")
    return sketched.withColumns(
        {
            "fingerprint": to_fingerprint(sketch),
            "estimated_shingles": estimate_shingle_count(sketch, k),
        }
    )


def sketch_text(text: Column, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Sketch the ASCII-lowercased text using shingles of `shingle_size` words. A shorter text is a single shingle.

    Long texts are processed in chunks to limit the number of hashes sorted at once.
    """
    if k < 2 or shingle_size < 1:
        raise ValueError(
            "A sketch needs at least two hashes, and a shingle at least one word."
        )

    def build_sketch(word_hashes: Column) -> Column:
        last_start = greatest(size(word_hashes) - shingle_size, lit(0))

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + (_SHINGLES_PER_PART - 1), last_start)
            )
            chunk_hashes = transform(
                starts,
                lambda start: xxhash64(F.slice(word_hashes, start + 1, shingle_size)),
            )
            return merge_sketches(sketch, chunk_hashes, k)

        empty = array().cast("array<bigint>")
        chunk_starts = sequence(lit(0), last_start, lit(_SHINGLES_PER_PART))
        return when(
            size(word_hashes) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _evaluate_once(
        transform(words(ascii_lower(text)), lambda word: xxhash64(word)), build_sketch
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, *keys: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge into one `sketch` per value of `keys`, including null, e.g. chapters into a book or texts into a source.

    Hashes are deduplicated across the cluster, then each task emits at most `k` per group, regardless of group size.
    """
    hashes = sketches.select(
        struct(*keys).alias("group"), explode_outer("sketch").alias("hash")
    )
    rank = dense_rank().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= k)
    return (
        bottom_k.groupBy("group")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sets have a similarity of 1."""
    return _sampled_fraction(
        array_intersect(left, right), array_union(left, right), _reach(left, right, k)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that occur in `reference`, or 1 if `query` is empty.

    Returns null if `reference` is so much larger that its sketch's hash range covers none of the hashes in `query`.
    """
    return _sampled_fraction(
        array_intersect(query, reference), query, _reach(query, reference, k)
    )


def estimate_shingle_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash range spanned by the `k` smallest hashes."""
    range_fraction = (get(sketch, k - 1) + 2.0**63) / 2.0**64
    return coalesce(try_divide(lit(k - 1), range_fraction), size(sketch))


def to_fingerprint(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode the output of `to_fingerprint` back into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("bigint"))


def _reach(left: Column, right: Column, k: int) -> Column:
    """Return the largest hash up to which both sketches contain every hash of their sets."""
    return least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))


def _sampled_fraction(subset: Column, superset: Column, max_hash: Column) -> Column:
    sample_size = size(F.filter(superset, lambda value: value <= max_hash))
    return when(size(superset) == 0, 1.0).otherwise(
        try_divide(size(subset), sample_size)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), func)[0]
