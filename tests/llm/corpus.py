"""Synthetic text builders and pure-Python reference implementations for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.operators.frames import create_small_df

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# The operators' internal and output column names, plus some names that need quoting.
CLASHING_NAMES = (
    "key",
    "KEY_",
    "pos",
    "col",
    "lines",
    "dropped",
    "n_lines",
    "position",
    "first",
    "times",
    "copy",
    "size",
    "shard",
    "node",
    "value",
    "digest",
    "component",
    "n_links",
    "score",
    "selected",
    "sketch",
    "host",
    "paths",
    "payload",
    "original",
    "tokens",
    "length",
    "draw",
    "grade",
    "a.b",
    "c`d e",
)


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    return create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_ddl and ', '}{extra_ddl}"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("untouched").alias(name) for name in CLASHING_NAMES))


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def ascii_lower(text: str) -> str:
    return text.translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (minimum id in the connected component, degree) for each row. `has_edge` takes two row indices."""
    neighbours = [set() for _ in ids]
    for i in range(len(ids)):
        for j in range(i):
            if has_edge(i, j):
                neighbours[i].add(j)
                neighbours[j].add(i)
    labels = {}
    for i in range(len(ids)):
        if i not in labels:
            visited = frontier = {i}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - visited
            ):
                visited = visited | frontier
            labels |= dict.fromkeys(
                visited,
                min((ids[n] for n in visited if ids[n] is not None), default=None),
            )
    return [(labels[i], len(neighbours[i])) for i in range(len(ids))]
