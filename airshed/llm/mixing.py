"""Mix sources to target weights by apportioning fixed-size blocks of words, using DataFrame operations.

1. Each source gets a target based on its weight, capped at `max_epochs` times its size.
2. Blocks are allocated to sources by target using the Sainte-Laguë method. The same method then allocates each
   source's blocks by size to its shards, which are seeded hash buckets of its documents.
3. A shard's documents form a circular sequence in seeded order. Its quota of blocks is read from a seeded start block,
   wrapping around as needed. The blocks are contiguous so that at most two documents per shard are split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from airshed.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from airshed.llm.rows import (
    document_key,
    deduplicate_by_key,
    repeat_rows,
    unique_column_name,
)
from airshed.llm.words import word_count
from airshed.workspace import materialize

# The block size shrinks until the smallest target spans this many blocks, limiting rounding error to about 0.5%.
_MIN_BLOCKS = 200


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps source names to weights. None is the key for the null source, and unlisted sources get weight 0.
    A sequence is instead assigned cyclically to the sources, sorted by code point with null last. The mix contains
    `budget` times the corpus word count, or fewer words if all weighted sources reach `max_epochs`.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_documents: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor the budget may be negative."
            )
        if min(self.max_epochs, self.block_words, self.shard_documents) < 1:
            raise ValueError(
                "Epochs, block words and shard documents must be at least 1."
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the word spans to sample from each document.

    The result has one row per input row: `doc_id`, its `size` in words, its source's `source_size` and `target`, the
    number of words `taken` including repeats, `source`, and the sampled `spans` (`start` and `length`, in words).
    It is deterministic regardless of input partitioning.

    Null or blank texts have size 0 and are never sampled. Long texts are not truncated. Null is treated as a regular
    source. IDs only seed the ordering, so they may be null or duplicated; duplicate rows count separately. Allocation
    ties go to the earlier source or shard. Empty input returns no rows, and other columns are ignored.
    """
    plan = _build_plan(documents, config)
    return plan.select(
        "key.doc_id", "size", "source_size", "target", "taken", "origin.source", "spans"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return whole documents with all their columns, each repeated by its rounded epoch count from `plan_mix`.

    Rows with the same ID, text and source are all represented by the one that sorts first.
    """
    key_col = unique_column_name(documents, "key")
    count_col = unique_column_name(documents, "times")
    counts = (
        _build_plan(documents, config)
        .filter("taken > 0")
        .groupBy("key")
        .agg(expr("bigint(round(sum(taken / size)))"))
    )
    deduplicated = deduplicate_by_key(
        documents.withColumn(key_col, document_key("source")), key_col
    )
    return repeat_rows(
        deduplicated.join(materialize(counts.toDF(key_col, count_col)), key_col),
        count_col,
    ).drop(key_col, count_col)


def _build_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct so that nulls sort last and joins are null-safe.
    source_key = struct(col("source").isNull().alias("is_null"), "source")
    sizes = documents.select(
        document_key("source"), source_key, word_count("text")
    ).toDF("key", "origin", "size")
    sizes = materialize(
        sizes.groupBy("key", "origin", "size").agg(count("*").alias("copy"))
    )
    sources = materialize(_compute_source_quotas(sizes, config))

    sharded = (
        repeat_rows(sizes, "copy")
        .join(sources.select("origin", "shards"), "origin")
        .withColumn("draw", xxhash64(lit(config.seed), "key", "copy"))
        .withColumn("shard", pmod("draw", "shards"))
        .repartition("origin", "shard")
    )
    shard_window = Window.partitionBy("origin", "shard").orderBy("draw", "key", "copy")
    sharded = materialize(
        sharded.withColumn("offset", F.sum("size").over(shard_window) - col("size"))
    )

    spans_sql = f"""
        filter(
            transform(
                transform(sequence(0, {config.max_epochs}), lap -> offset + lap * shard_size),
                first -> struct(
                    greatest(run_start, first) - first AS start,
                    least(run_end, first + size) - greatest(run_start, first) AS length)),
            span -> span.length > 0)"""
    return (
        sharded.join(
            _compute_shard_ranges(sharded, sources, config), ["origin", "shard"]
        )
        .withColumn("spans", expr(spans_sql))
        .withColumn(
            "taken", expr("aggregate(spans, 0L, (words, span) -> words + span.length)")
        )
    )


def _compute_source_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, `target`, number of `shards`, and quota of `source_blocks` of `block` words each."""
    sources = sizes.groupBy("origin").agg(
        expr("sum(size * copy) AS source_size"),
        ceil(F.sum("copy") / config.shard_documents).alias("shards"),
    )
    global_window = Window.partitionBy()
    allocation_columns = {
        "weight": _source_weight(config.weights),
        "cap": col("source_size") * config.max_epochs,
        "amount": F.sum("source_size").over(global_window) * float(config.budget),
    }
    min_target = F.min(nullifzero("votes")).over(global_window)
    targets = (
        allocate_capped_shares(sources.withColumns(allocation_columns))
        .select("origin", "source_size", "shards", col("share").alias("votes"))
        .withColumn(
            "block",
            greatest(
                least(floor(min_target / _MIN_BLOCKS), lit(config.block_words)), lit(1)
            ),
        )
        .withColumn(
            "house_seats",
            F.round(F.sum("votes").over(global_window) / col("block")).cast("bigint"),
        )
    )
    quotas = allocate_sainte_lague(targets, [], "origin").drop("house_seats")
    return quotas.withColumnsRenamed({"votes": "target", "seats": "source_blocks"})


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        position = array_position(names, struct("origin.source")) - 1
        weights = weights.values()
    else:
        position = (row_number().over(Window.orderBy("origin")) - 1) % len(weights)
    return coalesce(
        get(lit([float(weight) for weight in weights]), position.cast("int")), lit(0.0)
    )


def _compute_shard_ranges(
    sharded: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the word range, `run_start` to `run_end`, to sample from each shard. The range may wrap around."""
    shards = (
        sharded.groupBy("origin", "shard")
        .agg(F.sum("size").alias("votes"))
        .join(sources, "origin")
    )
    quotas = allocate_sainte_lague(
        shards.withColumnRenamed("source_blocks", "house_seats"), ["origin"], "shard"
    )
    first_block = pmod(
        xxhash64(lit(config.seed), "origin", "shard"),
        expr("greatest(ceil(votes / block), 1)"),
    )
    start = first_block * col("block")
    num_words = least(col("seats") * col("block"), col("votes") * config.max_epochs)
    return quotas.select(
        "origin",
        "shard",
        "source_size",
        "target",
        col("votes").alias("shard_size"),
        start.alias("run_start"),
        (start + num_words).alias("run_end"),
    )
