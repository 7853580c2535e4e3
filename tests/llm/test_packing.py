import base64
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    compute_sequence_costs,
)
from airshed.llm.tokenizer import Tokenizer
from airshed.workspace import materialize
from tests.compare import collect_records, collect_rows
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.metrics import shuffled_bytes

# Per token, 16 is the cheapest length, then 32, then 8.
COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def brute_force_packing(lengths):
    bins, placements = [], []

    def estimate_fill(size, pending):
        gap = size % pending[0]
        slack = sum(size - sum(items) for size, items in bins) + gap * sum(
            n for n in pending if n > gap
        ) / (size - gap)
        return min(
            size
            - gap
            + gap * min(sum(n for n in pending if n <= gap) / max(slack, 1), 1),
            sum(pending),
        )

    for i, length in enumerate(lengths):
        candidates = [
            (size - sum(items), bin_id)
            for bin_id, (size, items) in enumerate(bins)
            if size - sum(items) >= length
        ]
        if not candidates:
            sizes = [size for size in COSTS if size >= length]
            bins.append(
                (
                    min(
                        sizes,
                        key=lambda size: COSTS[size] / estimate_fill(size, lengths[i:]),
                    ),
                    [],
                )
            )
        bin_id = min(candidates)[1] if candidates else len(bins) - 1
        placements.append((bin_id, sum(bins[bin_id][1])))
        bins[bin_id][1].append(length)
    return [
        (bin_id, offset, min(size for size in COSTS if size >= sum(bins[bin_id][1])))
        for bin_id, offset in placements
    ]


def test_bins_open_at_cheapest_length_and_shrink_to_fit():
    placements = list(zip(*pack_best_fit([20, 13, 11, 9, 3, 1], COSTS)))
    assert placements == [
        (0, 0, 32),
        (1, 0, 16),
        (0, 20, 32),
        (2, 0, 16),
        (1, 13, 16),
        (0, 31, 32),
    ]
    assert list(zip(*pack_best_fit([10, 7, 6], COSTS))) == [
        (0, 0, 16),
        (1, 0, 8),
        (0, 10, 16),
    ]
    assert list(zip(*pack_best_fit([10, 10, 10], COSTS))) == [
        (0, 0, 32),
        (0, 10, 32),
        (0, 20, 32),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_best_fit_matches_brute_force(lengths):
    lengths.sort(reverse=True)
    assert list(zip(*pack_best_fit(lengths, COSTS))) == brute_force_packing(lengths)


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "", int(rng.lognormvariate(6.3, 1.2)) + 1) for doc_id in range(3000)
    ]
    rows += [
        (None, "", 70),
        (5, "other", 8192),
        (-1, None, None),
        (-2, "", 0),
        (-3, "", 1_000_000),
        *[rows[0]] * 1000,
    ]

    def pack(df):
        return pack_documents(df, col("n"), compute_sequence_costs(), shard_pieces=1000)

    placements = pack(
        with_clashing_columns(documents(spark, rows, "n bigint"))
    ).toArrow()
    assert collect_rows(placements) == collect_rows(
        pack(documents(spark, rows[::-1], "n bigint").repartition(3))
    )
    row_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for *row, start, length in collect_rows(
        placements, "doc_id", "content", "copy", "start", "length"
    ):
        assert start == row_lengths[tuple(row)] and start % 8192 == 0
        row_lengths[tuple(row)] += length
    for *sequence, offset, length in collect_rows(
        placements, "sequence_id", "capacity", "offset", "length"
    ):
        assert offset == seq_lengths[tuple(sequence)]
        seq_lengths[tuple(sequence)] += length
    assert Counter((row[0], n) for row, n in row_lengths.items()) == Counter(
        (doc_id, n) for doc_id, _, n in rows if n
    )
    assert all(
        size == min(s for s in compute_sequence_costs() if s >= used)
        for (_, size), used in seq_lengths.items()
    )
    assert sum(seq_lengths.values()) > 0.99 * sum(size for _, size in seq_lengths)
    assert (
        max(
            Counter(
                sequence >> 32
                for (sequence,) in collect_rows(placements, "sequence_id")
            ).values()
        )
        < 1000
    )


def test_filled_sequences_decode_to_original_texts(spark, tmp_path):
    # Synthetic vocabulary with one token per byte.
    (tmp_path / "bytes").write_text(
        "".join(f"{base64.b64encode(bytes([n])).decode()} {n}\n" for n in range(256))
    )
    tokenizer = Tokenizer.load("bytes", str(tmp_path))
    rows = [
        (1, "naïve <|endoftext|> " * 4),
        (2, "twice"),
        (2, "twice"),
        (None, "no id"),
        (3, None),
        (4, ""),
    ]
    placements = pack_documents(documents(spark, rows), tokenizer.count("text"), COSTS)
    filled_df = fill_sequences(
        placements, documents(spark, rows), tokenizer.encode("text"), padding=-1
    )
    sequences = {row["sequence_id"]: row for row in collect_records(filled_df)}
    texts = defaultdict(bytes)
    for piece in sorted(collect_records(placements), key=lambda piece: piece["start"]):
        sequence = sequences[piece["sequence_id"]]
        assert (
            len(sequence["tokens"]) == piece["capacity"]
            and piece["offset"] in sequence["offsets"]
        )
        texts[piece["doc_id"], piece["copy"]] += bytes(
            sequence["tokens"][piece["offset"] :][: piece["length"]]
        )
    assert Counter(
        (doc_id, text.decode()) for (doc_id, _), text in texts.items()
    ) == Counter(rows[:4])


@pytest.mark.parametrize(
    ("kind", "greatest"), [("int", 2**31 - 1), ("bigint", 2**63 - 1)]
)
def test_fill_sequences_supports_arbitrary_token_ids_and_lengths(spark, kind, greatest):
    start_ids = {1: 0, 2: 64_036, 3: 64_037, 4: -700, 5: greatest - 1499}
    df = documents(
        spark, [(doc_id, str(start_id)) for doc_id, start_id in start_ids.items()]
    )
    token_ids = F.sequence(col("text").cast(kind), col("text").cast(kind) + 1499)
    filled_df = fill_sequences(
        pack_documents(df, F.size(token_ids), {700: 1.0}), df, token_ids, padding=-1000
    )
    assert dict(filled_df.dtypes)["tokens"] == f"array<{kind}>"
    token_counts = Counter()
    for sequence in collect_records(filled_df):
        expected = []
        for piece in sequence["pieces"]:
            assert piece["offset"] == len(expected)
            expected += [
                start_ids[piece["doc_id"]] + piece["start"] + n
                for n in range(piece["length"])
            ]
            token_counts[piece["doc_id"]] += piece["length"]
        assert sequence["tokens"] == expected + [-1000] * (700 - len(expected))
    assert token_counts == dict.fromkeys(start_ids, 1500)


def test_fill_sequences_shuffles_each_text_once_and_two_bytes_per_token(
    spark, settings, folder
):
    settings(autoBroadcastJoinThreshold="-1")
    rng = random.Random(1)
    tokenizer = Tokenizer.load()
    texts = [" ".join(prose(rng, 5000)) for _ in range(20)]
    documents(spark, list(enumerate(texts))).write.parquet(folder)
    df = spark.read.parquet(folder)
    placements = materialize(
        pack_documents(df, tokenizer.count("text"), compute_sequence_costs())
    )
    filled_df = fill_sequences(placements, df, tokenizer.encode("text"), padding=-1)
    token_count = sum(
        len(row.tokens) - row.tokens.count(-1) for row in filled_df.collect()
    )
    min_bytes = sum(map(len, texts)) + 2 * token_count
    assert min_bytes < shuffled_bytes(filled_df) < 1.1 * min_bytes


def encode_single_batch(tokenizer, texts):
    (slices,) = tokenizer._encode(iter([pa.array(texts, pa.string())]))
    return [ids for part in slices for ids in part.to_pylist()]


@pytest.mark.parametrize("pattern", [Tokenizer.pattern, r"(?s).{1,7}"])
def test_batch_encoding_matches_tiktoken_per_text(pattern):
    # Synthetic texts, dense in characters that mark pre-tokenization boundaries.
    whitespace = re.findall(r"\s", "".join(map(chr, range(0x3001))))
    parts = [
        *whitespace,
        *[" "] * 20,
        *"\n\n\0'.a1é£—あ語🙂",
        "'s",
        "'ll",
        "the",
        "ing",
    ]
    rng = random.Random(1)
    tokenizer = Tokenizer(Tokenizer.load().ranks, pattern)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.ranks.splitlines())
    }
    reference = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20_000)
    ]
    for texts in (
        [None, *random_texts, None],
        [" begins with a space"],
        [None, ""],
        [],
    ):
        assert encode_single_batch(tokenizer, texts) == [
            reference.encode_ordinary(text or "") for text in texts
        ]


def test_no_token_spans_two_texts():
    # Synthetic vocabulary of all single bytes plus one two-byte whitespace token.
    tokens = [*(bytes([n]) for n in range(256)), b"\n "]
    tokenizer = Tokenizer(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), n) for n, token in enumerate(tokens)
        )
    )
    assert encode_single_batch(tokenizer, ["a\n", " ", "bc"]) == [
        [97, 10],
        [32],
        [98, 99],
    ]
    assert encode_single_batch(tokenizer, ["a\n ", "bc"]) == [[97, 256], [98, 99]]


def test_encodes_each_distinct_word_once_per_batch(monkeypatch):
    encoded_words = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def encode_spy(encoding, text):
        encoded_words.extend(text.split())
        return original_encode(encoding, text)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    encode_single_batch(
        Tokenizer.load(), ["The cat saw the dog", "The dog saw the cat"]
    )
    assert sorted(encoded_words) == ["The", "cat", "dog", "saw", "the"]


def test_counts_tokens_in_edge_case_texts_with_published_vocabulary(spark):
    rows = [
        (1, "Hello world"),
        (2, None),
        (3, " " * 2_000_000 + "x"),
        (4, "ab" * 1_000_000),
        (5, "a " * 500_000),
    ]
    counts = dict(
        collect_rows(
            documents(spark, rows).select(
                "doc_id", Tokenizer.load().count("text").alias("n")
            )
        )
    )
    assert (counts[1], counts[2], counts[5]) == (2, 0, 500_001) and min(
        counts[3], counts[4]
    ) >= 500_000


def test_handles_empty_input_and_rejects_invalid_config(spark, monkeypatch):
    assert (
        collect_rows(pack_documents(documents(spark, []), F.length("text"), COSTS))
        == []
    )
    with pytest.raises(ValueError, match="sequence lengths"):
        pack_documents(documents(spark, []), F.length("text"), {})
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer.load()
