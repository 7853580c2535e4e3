"""Task-local operations on shingle sets and their parity sketches.

A set is stored as a sorted array of 64-bit shingle hashes. Its parity sketch is a bit vector in which each shingle
flips the bit indexed by its hash. Shared shingles cancel out, so the Hamming distance between two sketches never
exceeds the size of the sets' symmetric difference, at any width. The similarity join uses two widths:

- At the full 2^64 bits, the sketch is split into segments, each keyed by the XOR of its set bit positions. If there
  are more segments than differences, some must match in both sketches, and accidental collisions are very rare.
- Folded to a few bits per shingle, the sketch prunes most dissimilar pairs with an XOR and a popcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.batches import (
    combine_hashes,
    hash_strings,
    split_words,
    run_start_mask,
)

# Band b holds the sets of up to `_FIRST_BAND_SIZE` * 2^b shingles.
_FIRST_BAND_SIZE = 64
_BANDS = 26
_FOLDED_BITS_PER_SHINGLE = 4
# Maximum cells per incidence matrix. Float32 products give exact counts up to four times this value.
_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-gram hashes, after ASCII lowercasing.

    A non-blank text with fewer than `shingle_size` words produces a single shingle.
    """
    vocabulary, codes, counts = split_words(pc.ascii_lower(texts))
    # Zero padding keeps shingles from crossing text boundaries and completes the single shingle of a short text.
    padded = np.insert(
        hash_strings(vocabulary)[codes], np.repeat(np.cumsum(counts), shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])
    starts = np.cumsum(counts + shingle_size) - (counts + shingle_size)
    stops = starts + np.maximum(counts - shingle_size + 1, counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:stop].view(np.int64)) for start, stop in zip(starts, stops)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


class SizeBands:
    """Sketch segmentation for a similarity threshold. Two sets are compared in the size band of the smaller set."""

    def __init__(self, threshold: Fraction):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._segments = [
            self._enough_segments(_FIRST_BAND_SIZE << band) for band in range(_BANDS)
        ]

    def tolerances(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each band in which a set of `size` can match, with the maximum symmetric difference for a match."""
        if size:
            min_match_size = -(-size * self._shared // self._whole)
            for band in range(_band_index(min_match_size), _band_index(size) + 1):
                yield band, self._most_differences(min(size, _FIRST_BAND_SIZE << band))

    def segment_keys(
        self, shingles: np.ndarray, band: int, tolerance: int
    ) -> np.ndarray:
        """Return a join key for each non-empty segment. The lowest bit of a key is the parity of its band.

        Empty segments get no keys, since any two sets have some in common. They matter only for two sets whose
        non-empty segments could all differ; those rare sets all get the same additional fallback key.
        """
        segment_ids = (shingles >> 33) * self._segments[band] >> 31
        keys = np.bitwise_xor.reduceat(
            shingles, np.flatnonzero(run_start_mask(segment_ids))
        )
        if len(keys) <= tolerance:
            keys = np.append(keys, 0)
        return (keys << 1) + band

    def _most_differences(self, overlap: int) -> int:
        return overlap * (self._whole - self._shared) // self._shared

    def _enough_segments(self, size: int) -> int:
        """Choose a segment count so that a set of `size` nearly always fills more than can differ, with a margin."""
        tolerance = self._most_differences(size)
        target_occupied = min(1.1 * tolerance + 2 * math.sqrt(tolerance), 0.98 * size)
        num_segments = tolerance + 1
        while num_segments * -math.expm1(-size / num_segments) < target_occupied:
            num_segments += 1 + num_segments // 100
        return min(num_segments, 1 << 31)


def similar_sets(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the (`left`, `right`) pairs with Jaccard similarity of at least `threshold`."""
    numerator, denominator = threshold.as_integer_ratio()
    size_sums = np.add.outer(
        [len(shingles) for shingles in left], [len(shingles) for shingles in right]
    )
    pair_mask = hamming_distances(left, right) * (
        denominator + numerator
    ) <= size_sums * (denominator - numerator)
    if pair_mask.any():
        rows = np.flatnonzero(pair_mask.any(axis=1))
        columns = np.flatnonzero(pair_mask.any(axis=0))
        overlaps = _intersection_sizes(
            [left[row] for row in rows], [right[column] for column in columns]
        )
        candidate_index = np.ix_(rows, columns)
        pair_mask[candidate_index] &= (
            overlaps * denominator
            >= (size_sums[candidate_index] - overlaps) * numerator
        )
    return pair_mask


def hamming_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return pairwise Hamming distances between folded sketches, which are lower bounds on symmetric differences."""
    num_bits = 64 * (
        1 + max(map(len, [*left, *right])) * _FOLDED_BITS_PER_SHINGLE // 64
    )

    def build_sketch(shingles: np.ndarray) -> np.ndarray:
        return np.packbits(
            (np.bincount(shingles % num_bits, minlength=num_bits) & 1).astype(bool)
        ).view(np.uint64)

    right_sketches = np.stack([build_sketch(shingles) for shingles in right])
    return np.stack(
        [
            np.bitwise_count(build_sketch(shingles) ^ right_sketches).sum(
                axis=1, dtype=np.int64
            )
            for shingles in left
        ]
    )


def _band_index(size: int) -> int:
    return ((size - 1) // _FIRST_BAND_SIZE).bit_length()


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shingles found on both sides."""
    sets = [*left, *right]
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    present_by_side = np.zeros((2, len(vocabulary)), bool)
    present_by_side[(set_ids >= len(left)).astype(int), shingle_ids] = True
    is_shared = present_by_side.all(axis=0)
    set_ids = set_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    sizes = np.zeros((len(left), len(right)), np.int64)
    num_columns = int(is_shared.sum())
    chunk_width = _MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, chunk_width):
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
