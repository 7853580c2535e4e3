"""Exact Jaccard similarity self-join on documents' word shingles, using parity sketches.

Similar sets differ in few shingles, so by the pigeonhole principle some segments of their sketches match exactly (see
`airshed.llm.parity_sketch`). The join prunes the corpus in three stages, none of which introduces false negatives:

1. Count segment frequencies across all documents. A set with more unique segments than its tolerance (the number of
   differences allowed) cannot have a match. This prunes most of a corpus in one aggregation, without shuffling text.
2. Prefix filtering: assign each remaining set to the buckets of its `tolerance + 1` rarest segments. Common lines and
   passages therefore create no buckets, except among documents that contain little else.
3. Compare sets that share a bucket by Hamming distance, then verify them exactly (see `airshed.llm.linking`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
)

from airshed.llm.batches import to_list_array, to_numpy_views, text_slices
from airshed.llm.linking import build_distinct_nodes, link_nodes, find_shared_buckets
from airshed.llm.parity_sketch import SizeBands, build_shingle_sets, similar_sets
from airshed.llm.rows import (
    document_key,
    deduplicate_by_key,
    release_shuffles,
    unique_column_name,
)
from airshed.operators.frames import broadcast_if_small
from airshed.workspace import materialize

_SKETCH_SCHEMA = "owner bigint, spare int, keys array<bigint>"
_TOLERANCES = pa.list_(pa.struct([("band", pa.int32()), ("tolerance", pa.int32())]))
# The first-stage count needs only these bits of a key. Collisions make keys look shared, which only adds candidates.
_COUNTED_BITS = (1 << 48) - 1


def find_jaccard_components(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`, which must exceed 0.5.

    A document's shingles are its distinct sequences of `shingle_words` consecutive words, ASCII-lowercased; a shorter
    text is a single shingle. Shingles are compared by 64-bit hash. Returns one row per input row: `doc_id`,
    `n_shingles`, `component_id` (the minimum id in the row's connected component, including its own) and `n_links`
    (the number of other rows directly linked to it).

    Null, empty or blank text has no shingles and no links. Long texts are not truncated. The threshold is inclusive.
    Links depend only on the text, so duplicate rows are linked to each other, and rows that share an id each get
    their own result. `component_id` is null only if every id in the component is null. Empty input yields no rows,
    and other columns are ignored.
    """
    return _link_documents(documents, threshold, shingle_words).select(
        "key.doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_jaccard_components`, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Rows without words are kept, apart from duplicates
    with the same id and text.
    """
    key_col = unique_column_name(documents, "key")
    representatives = (
        _link_documents(documents, threshold, shingle_words)
        .filter("key.doc_id <=> component_id")
        .groupBy("component", expr("if(component IS NULL, key, NULL)"))
        .agg(F.min("key").alias(key_col))
    )
    deduplicated = deduplicate_by_key(
        documents.withColumn(key_col, document_key()), key_col
    )
    return deduplicated.join(
        representatives.select(key_col), key_col, "left_semi"
    ).drop(key_col)


def _link_documents(
    documents: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0.5 and at most 1, and a shingle needs at least one word."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    bands = SizeBands(min_similarity)
    texts = documents.select(document_key().alias("key"), "text")

    summary_schema = (
        "key struct<doc_id: bigint, content: bigint>, digest binary, n_shingles bigint"
    )
    summary_schema += ", tolerances array<struct<band: int, tolerance: int>>"
    summaries = materialize(
        _map_sets(texts, shingle_words, partial(_summarise_sets, bands), summary_schema)
    )
    nodes = build_distinct_nodes(
        summaries.filter("n_shingles > 0"), "key.doc_id", "digest", "tolerances"
    )

    sketches = _map_sets(
        texts, shingle_words, partial(_sketch_documents, bands), _SKETCH_SCHEMA
    )
    candidate_ids = broadcast_if_small(_find_candidate_ids(nodes, sketches), lit(16))
    candidate_texts = texts.join(
        candidate_ids, expr("key.doc_id <=> first_id"), "left_semi"
    )
    sets = _map_sets(
        candidate_texts,
        shingle_words,
        _list_shingles,
        "digest binary, value array<bigint>",
    )
    release_shuffles(documents.sparkSession)
    sets = materialize(
        sets.dropDuplicates(["digest"])
        .join(nodes, "digest")
        .select("node", "copies", "value")
    )

    is_linked = partial(similar_sets, threshold=min_similarity)
    within_half_distance = partial(similar_sets, threshold=(1 + min_similarity) / 2)
    components = link_nodes(
        nodes,
        sets,
        _prefix_filter_buckets(sets, bands),
        is_linked,
        within_half_distance,
    )
    return summaries.join(components, "digest", "left").selectExpr(
        "key",
        "n_shingles",
        "component",
        "coalesce(component_id, key.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _find_candidate_ids(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the `first_id` of each set whose unique segment count is within tolerance in at least one band.

    A set belongs to at most two adjacent bands, so parity is enough to identify the band. A segment is unique to a set
    if its frequency equals the set's number of copies. Sets that share a `first_id` cannot be distinguished here, so
    they all remain candidates.
    """
    unique_counts = (
        sketches.select("owner", explode("keys").alias("key"))
        .groupBy(col("key").bitwiseAND(_COUNTED_BITS).alias("key"))
        .agg(F.min("owner").alias("first_id"), count("*").alias("copies"))
        .groupBy("first_id", expr("key % 2 = 1 AS odd"), "copies")
        .agg(count("*").alias("own_segments"))
    )
    tolerances = (
        nodes.select("first_id", "copies", inline("tolerances"))
        .groupBy("first_id", expr("band % 2 = 1 AS odd"))
        .agg(
            count("*").alias("sets"),
            F.max("copies").alias("copies"),
            F.max("tolerance").alias("tolerance"),
        )
    )
    band_stats = tolerances.join(unique_counts, ["first_id", "odd", "copies"], "left")
    return (
        band_stats.filter("sets > 1 OR coalesce(own_segments, 0) <= tolerance")
        .select("first_id")
        .distinct()
    )


def _prefix_filter_buckets(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return each set's shared segments, excluding the `spare` most frequent ones in each band.

    All sets rank segments in the same global order. The first segment that two similar sets share can only be preceded
    by segments in which they differ, so it falls within both prefixes.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_sketches(bands, batch["node"], to_numpy_views(batch["value"]))

    sketches = sets.select("node", "value").mapInArrow(sketch_batches, _SKETCH_SCHEMA)
    entries = find_shared_buckets(
        sketches.selectExpr("owner AS node", "spare", "explode(keys) AS key")
    )
    frequency_window = Window.partitionBy("node", col("key").bitwiseAND(1)).orderBy(
        desc("holders"), "key"
    )
    return (
        entries.repartition("node")
        .withColumn("rank", row_number().over(frequency_window))
        .filter("rank > spare")
    )


def _map_sets(
    texts: DataFrame,
    shingle_words: int,
    batch_fn: Callable[[pa.Array, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` to batches of document keys and shingle sets, which are cheaper to recompute than to persist."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield batch_fn(
                    batch["key"][row_slice],
                    build_shingle_sets(batch["text"][row_slice], shingle_words),
                )

    return texts.mapInArrow(map_batches, schema)


def _summarise_sets(
    bands: SizeBands, keys: pa.Array, sets: list[np.ndarray]
) -> pa.RecordBatch:
    sizes = [len(shingles) for shingles in sets]
    tolerances = pa.array([list(bands.tolerances(size)) for size in sizes], _TOLERANCES)
    return pa.record_batch(
        {
            "key": keys,
            "digest": _hash_sets(sets),
            "n_shingles": sizes,
            "tolerances": tolerances,
        }
    )


def _list_shingles(_keys: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"digest": _hash_sets(sets), "value": _as_lists(sets)})


def _sketch_documents(
    bands: SizeBands, keys: pa.Array, sets: list[np.ndarray]
) -> pa.RecordBatch:
    return _build_sketches(bands, keys.field("doc_id"), sets)


def _build_sketches(
    bands: SizeBands, owner_ids: pa.Array, sets: list[np.ndarray]
) -> pa.RecordBatch:
    """Build one row per set and band, with its segment `keys` and the number the prefix filter may drop (`spare`)."""
    row_indices, suffix_lengths, keys = [], [], []
    for row_index, shingles in enumerate(sets):
        for band, tolerance in bands.tolerances(len(shingles)):
            row_indices.append(row_index)
            keys.append(bands.segment_keys(shingles, band, tolerance))
            suffix_lengths.append(len(keys[-1]) - (tolerance + 1))
    owners = owner_ids.take(pa.array(row_indices, pa.int64()))
    return pa.record_batch(
        {
            "owner": owners,
            "spare": pa.array(suffix_lengths, pa.int32()),
            "keys": _as_lists(keys),
        }
    )


def _hash_sets(sets: Sequence[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )


def _as_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate([np.empty(0, np.int64), *arrays]),
        [len(array) for array in arrays],
    )
