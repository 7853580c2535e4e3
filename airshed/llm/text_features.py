"""Document-level feature hashing, run on executors."""

from __future__ import annotations

from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.batches import (
    combine_hashes,
    hash_strings,
    split_words,
    run_start_mask,
)

# One hash seed per feature type.
_WORD, _ENDING, _REPETITION, _ODD_WORDS, _SHORTNESS = (
    np.uint64(type_id << 32) for type_id in range(1, 6)
)
_STEPS = 10
# Scales suffix features so that a frequent suffix outweighs a single word.
_ENDING_SCALE = 4


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: `columns` and `values` in row-major order, with each row's entry count in `sizes`."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._row_sums(weights[self.columns] * self.values)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, num_columns
        )

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Select the columns in `column_mask` and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        return SparseRows(
            self._row_sums(entry_mask).astype(int), columns, self.values[entry_mask]
        )

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            entries, (np.cumsum(self.sizes) - self.sizes)[is_nonempty]
        )
        return sums


def hashed_features(texts: pa.Array, num_buckets: int) -> SparseRows:
    """Return one row per text, with its features hashed into `num_buckets` columns.

    - Content: a binary bag of words, ignoring case and surrounding punctuation. Binary values keep a few informative
      words from being diluted in a long text.
    - Style: the square root of the relative frequency of each two-character suffix of the unnormalized words.
    - Statistics: the repeated bigram ratio, the non-alphabetic word ratio and a shortness score. Each is
      thermometer-encoded over ten thresholds, with a 1 for every threshold exceeded.
    """
    vocabulary, word_ids, counts = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(pc.ascii_trim(vocabulary, punctuation)))
    suffixes = pc.utf8_slice_codeunits(vocabulary, -2).dictionary_encode()
    suffixes = hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()]
    row_ids = np.repeat(np.arange(len(texts)), counts)

    def hash_to_column(seed: np.uint64, values: np.ndarray) -> np.ndarray:
        return (
            (combine_hashes(seed, values.astype(np.uint64)) >> np.uint64(32))
            % np.uint64(num_buckets)
        ).astype(np.int64)

    word_keys = np.sort(row_ids << 32 | hash_to_column(_WORD, word_hashes)[word_ids])
    word_keys = word_keys[run_start_mask(word_keys)]
    suffix_keys, occurrences = np.unique(
        row_ids << 32 | hash_to_column(_ENDING, suffixes)[word_ids], return_counts=True
    )
    is_alpha = pc.utf8_is_alpha(pc.ascii_trim(vocabulary, ".,")).to_numpy(
        zero_copy_only=False
    )
    stats = {
        _REPETITION: (
            counts
            - 1
            - _count_distinct_bigrams(word_hashes[word_ids], row_ids, len(texts))
        )
        / np.maximum(counts, 1),
        _ODD_WORDS: np.bincount(row_ids[~is_alpha[word_ids]], minlength=len(texts))
        / np.maximum(counts, 1),
        _SHORTNESS: 1 - np.log2(counts + 1) / _STEPS,
    }
    stat_keys = []
    for seed, stat in stats.items():
        row, step = np.nonzero(stat[:, None] * _STEPS > np.arange(_STEPS))
        stat_keys.append(row << 32 | hash_to_column(seed, step))

    keys = np.concatenate([suffix_keys, word_keys, *stat_keys])
    values = np.ones(len(keys), np.float32)
    values[: len(suffix_keys)] = _ENDING_SCALE * np.sqrt(
        occurrences / counts[suffix_keys >> 32]
    )
    row_order = np.argsort(keys >> 32, kind="stable")
    return SparseRows(
        np.bincount(keys >> 32, minlength=len(texts)),
        keys[row_order].astype(np.int32),
        values[row_order],
    )


def _count_distinct_bigrams(
    word_hashes: np.ndarray, row_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct word bigrams in each text."""
    bigram_hashes = combine_hashes(
        word_hashes[:-1] >> np.uint64(1), word_hashes[1:]
    ) >> np.uint64(32)
    bigram_keys = np.sort(
        (row_ids[1:] << 32 | bigram_hashes.astype(np.int64))[
            row_ids[1:] == row_ids[:-1]
        ]
    )
    return np.bincount(
        bigram_keys[run_start_mask(bigram_keys)] >> 32, minlength=num_texts
    )
