"""Tokenize texts on executors with a published byte-pair encoding (BPE) vocabulary.

BPE merges dominate the cost. No token spans two words, so only the distinct words in a batch are encoded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from airshed.llm.batches import text_slices

# Standard pre-tokenization pattern for byte-level BPE vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder cannot handle very long runs of letters or whitespace, so texts are chunked. A chunk ends before a space
# followed by a word, which leaves the tokens unchanged, or failing that, inside such a run.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?= \S))|.{8192}", re.DOTALL)
# Lookup tables for classifying UTF-8 bytes.
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_WHITE_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_MAY_BEGIN_WHITE_SPACE = _IS_WHITE_SPACE | np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
# Each distinct word is encoded once per slice of texts, so larger slices trade memory for speed.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer that ships its rank file contents to executors. It has no special tokens; null has no tokens."""

    ranks: bytes = field(repr=False)
    pattern: str = _PRETOKENIZE_PATTERN

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Tokenizer:
        """Read a rank file on the driver. `folder` defaults to the environment variable TOKENIZER_DIR."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                f"Name the folder that holds {name}, or set TOKENIZER_DIR to it."
            )
        return cls(Path(folder, name).read_bytes())

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode(batches):
                yield pa.concat_arrays([ids.value_lengths() for ids in encoded]).cast(
                    pa.int64()
                )

        return count_tokens(text)

    def encode(self, text: Column | str) -> Column:
        """Return the token IDs for each text."""

        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in self._encode(batches):
                yield pa.concat_arrays(list(encoded))

        return token_ids(text)

    def _encode(self, batches: Iterator[pa.Array]) -> Iterator[Iterator[pa.ListArray]]:
        """Yield the token IDs for each batch of texts, in one or more slices."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        encoding = tiktoken.Encoding(
            "corpus", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        token_lengths = np.zeros(encoding.n_vocab, np.int32)
        token_lengths[list(ranks.values())] = list(map(len, ranks))

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            chunks = (_CHUNK_PATTERN.findall(text.as_py() or "") for text in texts)
            chunks = pa.array(chunks, pa.list_(pa.large_string()), size=len(texts))
            data, chunk_offsets = _bytes_and_offsets(chunks.values)
            is_boundary = self._word_breaks(data, chunk_offsets)
            is_boundary[chunk_offsets] = True
            offsets = np.flatnonzero(is_boundary)
            words = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
            )
            dict_encoded = words.dictionary_encode()
            ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            first_word_indices = np.searchsorted(
                offsets, chunk_offsets[chunks.offsets.to_numpy()]
            )
            return pa.ListArray.from_arrays(
                ids.offsets.take(first_word_indices), ids.values
            )

        def encode_words(words: pa.Array) -> pa.ListArray:
            """Encode words, batching those separated by a safe boundary because one call per word would be slow."""
            data, offsets = _bytes_and_offsets(words)
            splits = np.union1d(
                0, offsets[~self._word_breaks(data, offsets)[offsets]]
            ).tolist()
            encoded = [
                encoding.encode_to_numpy(str(data[start:stop], "utf-8"))
                for start, stop in pairwise(splits)
            ]
            ids = np.concatenate([np.empty(0, np.uint32), *encoded]).view(np.int32)
            token_offsets = np.searchsorted(
                np.cumsum(token_lengths[ids]), offsets, side="right"
            )
            return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

        for texts in batches:
            yield map(
                encode_texts,
                [texts[row_slice] for row_slice in text_slices(texts, _SLICE_BYTES)]
                or [texts],
            )

    def _word_breaks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask over byte positions, including the end, marking where a split cannot change the tokens.

        Splits are safe before the last whitespace preceding a word, and between an alphanumeric and following
        punctuation. A custom pattern may match across words, so no positions are marked for one.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.pattern == _PRETOKENIZE_PATTERN:
            prev_bytes = data[:-2]
            curr_bytes = data[1:-1]
            next_bytes = data[2:]
            candidates = np.flatnonzero(curr_bytes < ord("0"))
            precedes_word = (
                _IS_WHITE_SPACE[curr_bytes[candidates]]
                & ~_MAY_BEGIN_WHITE_SPACE[next_bytes[candidates]]
            )
            is_boundary[1:][candidates] = (
                precedes_word | _IS_ALPHANUMERIC[prev_bytes[candidates]]
            )
            # The lookahead is invalid at a string's last byte because the next byte belongs to another string.
            is_boundary[offsets[1:] - 1] = False
        return is_boundary


def _bytes_and_offsets(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an unsliced string array, including the final end offset."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(strings) + 1)
        if len(strings)
        else np.zeros(1, np.int64)
    )
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets
