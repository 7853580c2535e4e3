"""Line-level deduplication across documents, to remove banners, signatures, copied paragraphs and similar text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
)

from airshed.llm.rows import document_key, unique_column_name
from airshed.llm.words import WHITE_SPACE, ascii_lower, text_or_empty
from airshed.operators.frames import join_group_aggregates, with_column_evaluated_once
from airshed.workspace import materialize


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop lines from `text` that occur in at least `min_documents` documents, and add `n_lines` and `n_dropped`.

    Text is split on newlines. Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. Lines
    shorter than `min_length` code points after trimming are always kept. With `keep_first`, the document with the
    smallest id keeps all its occurrences of a line. Retained lines are rejoined unchanged, in their original order.

    Returns one row per input row, preserving other columns. Null or empty text counts as one empty line and is returned
    as an empty string. Long texts are not truncated. Rows that share an id, including duplicate rows, count as one
    document, so they are not deduplicated against each other; rows with a null id form one more document, which sorts
    last. Empty input yields no rows. Existing `n_lines` and `n_dropped` columns are overwritten.
    """
    key, dropped, lines = (
        unique_column_name(documents, name) for name in ("key", "dropped", "lines")
    )
    lines_to_drop = _find_dropped_positions(
        documents, min_documents, min_length, keep_first
    ).toDF(key, dropped)
    joined = join_group_aggregates(
        documents.withColumn(key, document_key()), lines_to_drop, [key], "left"
    )

    dropped_positions = coalesce(dropped, array())
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    output_cols = {
        "text": array_join(
            transform(retained_positions, lambda position: col(lines)[position]), "\n"
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": size(dropped_positions).cast("bigint"),
    }
    return (
        with_column_evaluated_once(joined, lines, _split_lines())
        .withColumns(output_cols)
        .drop(key, dropped, lines)
    )


def _split_lines() -> Column:
    return split(text_or_empty("text"), "\n")


def _find_dropped_positions(
    documents: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    """Return each affected document's key and the line positions to drop. Lines are shuffled as 128-bit hashes."""
    lines = documents.select(document_key().alias("key"), "text").select(
        "key", posexplode(_split_lines())
    )
    normalised = with_column_evaluated_once(
        lines, "stripped", btrim("col", lit(WHITE_SPACE))
    )
    normalised = normalised.filter(length("stripped") >= min_length).withColumn(
        "line", ascii_lower(col("stripped"))
    )
    hashed = materialize(
        normalised.selectExpr(
            "key", "pos", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
        )
    )

    line_docs = hashed.select("high", "low", "key.doc_id").distinct()
    doc_freq = line_docs.groupBy("high", "low").agg(
        count("*").alias("documents"), F.min("doc_id").alias("first_id")
    )
    duplicates = join_group_aggregates(
        hashed, doc_freq.filter(col("documents") >= min_documents), ["high", "low"]
    )
    if keep_first:
        duplicates = duplicates.filter("NOT key.doc_id <=> first_id")
    return duplicates.groupBy("key").agg(collect_set("pos"))
