"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing bin packing.

Only documents that exceed the longest sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). The pieces are hash-partitioned into shards of bounded size, and each shard is packed independently. All shards
have the same length distribution, so this wastes only about one extra sequence per shard compared with global packing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from airshed.llm.batches import to_list_array, to_numpy_views
from airshed.llm.rows import document_key, deduplicate_by_key, repeat_rows
from airshed.workspace import materialize

_PIECE_COLUMNS = ["doc_id", "content", "copy", "start", "length"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, content bigint, copy bigint, start bigint, length bigint"
)
_PLACEMENT_SCHEMA += ", sequence_id bigint, offset bigint, capacity bigint"
_COPIES_PER_ENCODING = 1000
_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
# Token IDs are shuffled in whole blocks. This size divides the usual sequence lengths, so pieces carry no extra IDs.
_TOKENS_PER_BLOCK = 512


def compute_sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost is a fixed `overhead`, plus the length, plus an attention term that doubles the per-token cost at a
    length of `attention_parity`.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


def pack_documents(
    documents: DataFrame,
    token_count: Column,
    costs: Mapping[int, float],
    shard_pieces: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Assign every token to a sequence.

    `token_count` is a document's length, and `costs` maps each allowed sequence length to its cost.

    The result has one row per piece: `length` tokens from position `start` of a document are placed at `offset` in
    sequence `sequence_id`, which holds `capacity` tokens. `doc_id`, the text hash `content` and the `copy` number
    identify the input row. The result is deterministic regardless of input partitioning.

    Documents with a zero or null token count produce no pieces. Those that exceed the longest sequence are split into
    full-length pieces and a remainder. IDs may be null or duplicated, and each duplicate row is packed as a separate
    `copy`. Pieces of equal length are placed in seeded order, and best-fit ties go to the earlier sequence. Empty
    input returns no rows, and other columns are ignored.
    """
    if not costs or min(*costs, shard_pieces) < 1:
        raise ValueError(
            "Packing needs sequence lengths, and they and the pieces per shard must be at least 1."
        )
    max_length, costs = max(costs), dict(costs)
    sizes = documents.select(
        document_key().alias("key"), token_count.cast("bigint").alias("tokens")
    )
    sizes = materialize(
        sizes.groupBy("key.doc_id", "key.content", "tokens").agg(
            count("*").alias("copy")
        )
    )
    sizes = sizes.filter("tokens > 0")
    num_shards = (
        1
        + (sizes.agg(expr(f"sum(copy * ceil(tokens / {max_length}))")).first()[0] or 0)
        // shard_pieces
    )

    def pack_shard(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("draw", "ascending")])
        local_id, offset, capacity = pack_best_fit(pieces["length"].to_pylist(), costs)
        placements = {
            "sequence_id": pieces["shard"].to_numpy() << 32 | local_id,
            "offset": offset,
            "capacity": capacity,
        }
        return pa.table({name: pieces[name] for name in _PIECE_COLUMNS} | placements)

    return (
        repeat_rows(sizes, "copy")
        .withColumn("start", expr(f"explode(sequence(0, tokens - 1, {max_length}))"))
        .withColumn("length", expr(f"least(tokens - start, {max_length})"))
        .withColumn("draw", xxhash64(lit(seed), *_PIECE_COLUMNS))
        .withColumn("shard", pmod("draw", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def fill_sequences(
    placements: DataFrame, documents: DataFrame, token_ids: Column, padding: int
) -> DataFrame:
    """Build the sequences planned by `pack_documents`, using the `token_ids` expression to tokenize each document.

    Each row has `sequence_id`, `tokens` padded to capacity, the start `offsets` of its pieces, and those `pieces` as
    structs of `doc_id`, `content`, `copy`, `start`, `length` and `offset`. Texts are shuffled once, to join with their
    placements, and token IDs once, to group them by sequence.
    """
    # Join key types must match exactly, including field nullability, or the join would shuffle the texts again.
    deduplicated = deduplicate_by_key(
        documents.select(document_key().cast(_KEY_TYPE).alias("key"), "text"), "key"
    )
    join_key = struct("doc_id", "content").cast(_KEY_TYPE).alias("key")
    copy_groups = placements.groupBy(join_key, expr(f"copy div {_COPIES_PER_ENCODING}"))
    doc_placements = copy_groups.agg(
        expr(
            "collect_list(struct(sequence_id, capacity, offset, copy, start, length)) AS places"
        )
    )
    encoded = deduplicated.join(doc_placements, "key").select(
        "key.*", "places", _encode_token_blocks(token_ids).alias("ids")
    )
    first_block = f"int(start div {_TOKENS_PER_BLOCK})"
    last_block = f"int((start + length - 1) div {_TOKENS_PER_BLOCK})"
    blocks = expr(
        f"slice(ids.blocks, {first_block} + 1, {last_block} - {first_block} + 1) AS blocks"
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", *_PIECE_COLUMNS, "ids.dtype", blocks))
    ).alias("pieces")
    pieces = encoded.select("doc_id", "content", "ids", inline("places"))
    sequences = pieces.groupBy("sequence_id").agg(
        F.max("capacity").alias("capacity"), sorted_pieces
    )
    use_int64 = (
        documents.select(coalesce(token_ids[0], lit(padding))).schema[0].dataType
        == LongType()
    )
    return sequences.select(
        "sequence_id",
        _padded_tokens("pieces", "capacity", padding, use_int64).alias("tokens"),
        col("pieces.offset").alias("offsets"),
        arrays_zip(
            *(col(f"pieces.{name}").alias(name) for name in [*_PIECE_COLUMNS, "offset"])
        ).alias("pieces"),
    )


def _encode_token_blocks(token_ids: Column) -> Column:
    """Encode token IDs as binary `blocks` in the smallest `dtype` that fits, e.g. two bytes for IDs below 65,536."""

    def downcast_and_split(ids: np.ndarray) -> tuple[str, list[bytes]]:
        if ids.min(initial=0) == 0:
            ids = ids.astype(np.min_scalar_type(ids.max(initial=0)))
        return ids.dtype.str, [
            ids[start : start + _TOKENS_PER_BLOCK].tobytes()
            for start in range(0, len(ids), _TOKENS_PER_BLOCK)
        ]

    @arrow_udf("struct<dtype: string, blocks: array<binary>>")
    def encode_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct({"dtype": pa.string(), "blocks": pa.list_(pa.binary())})
        for batch in batches:
            yield pa.array(
                map(downcast_and_split, to_numpy_views(batch)),
                result_type,
                size=len(batch),
            )

    return encode_blocks(token_ids)


def _padded_tokens(
    pieces_col: str, capacity_col: str, padding: int, use_int64: bool
) -> Column:
    """Assemble a sequence's padded token IDs from its pieces' blocks, as int64 if `use_int64` and otherwise int32."""

    @arrow_udf("array<bigint>" if use_int64 else "array<int>")
    def assemble_tokens(sequences: pa.Array, capacities: pa.Array) -> pa.Array:
        sizes = capacities.to_pylist()
        tokens = np.full(sum(sizes), padding, np.int64 if use_int64 else np.int32)
        for sequence_start, sequence in zip(accumulate(sizes, initial=0), sequences):
            for piece in sequence.as_py():
                ids = np.frombuffer(b"".join(piece["blocks"]), piece["dtype"])
                ids = ids[piece["start"] % _TOKENS_PER_BLOCK :][: piece["length"]]
                tokens[sequence_start + piece["offset"] :][: len(ids)] = ids
        return to_list_array(tokens, sizes)

    return assemble_tokens(pieces_col, capacity_col)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces within a task, returning each piece's sequence ID, offset and sequence capacity.

    `lengths` must be in descending order. Each piece goes to the sequence where it leaves the least free space. If
    none fits, a new sequence is opened at the length with the lowest cost per token it is expected to hold. Finally,
    each sequence is resized to the cheapest length that holds its contents.
    """
    open_bins: list[tuple[int, int]] = []
    used_tokens: list[int] = []
    sequence_ids, offsets, total_free = [], [], 0
    suffix_sums = list(accumulate(reversed(lengths), initial=0))[::-1]

    def estimate_token_cost(size: int, piece_index: int) -> float:
        """Estimate the cost per token of a sequence filled with pieces of this length.

        The remaining gap competes with all other free space for the smaller pieces.
        """
        gap = size % lengths[piece_index]
        filler_tokens = suffix_sums[bisect_left(lengths, -gap, key=neg)]
        future_gaps = gap * (suffix_sums[piece_index] - filler_tokens) / (size - gap)
        expected_tokens = (
            size - gap + gap * min(filler_tokens / max(total_free + future_gaps, 1), 1)
        )
        return costs[size] / min(expected_tokens, suffix_sums[piece_index])

    for piece_index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, sequence_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (estimate_token_cost(size, piece_index), size)
                for size in costs
                if size >= length
            )
            sequence_id, total_free = len(used_tokens), total_free + free_space
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        total_free -= length
        if free_space > length:
            insort(open_bins, (free_space - length, sequence_id))
    capacities = [
        min((cost, size) for size, cost in costs.items() if size >= used)[1]
        for used in used_tokens
    ]
    return np.array(sequence_ids), np.array(offsets), np.array(capacities)[sequence_ids]
