import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import linking
from airshed.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from airshed.llm.parity_sketch import SizeBands, hamming_distances, build_shingle_sets
from airshed.operators import frames
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    brute_force_components,
    documents,
    prose,
    shingles_of,
    with_clashing_columns,
)


def edge_case_corpus():
    rng, texts = random.Random(5), []
    # Prefixes of increasing length form chains of pairs on both sides of the threshold and the size band boundaries.
    for max_length, step in [(24, 1), (100, 4), (190, 9), (400, 23)]:
        words = prose(rng, max_length)
        texts += [words[:length] for length in range(1, max_length, step)]
    base = prose(rng, 150)
    shared_prefix = prose(rng, 60)
    for _ in range(90):
        edit_positions = set(rng.sample(range(150), rng.randrange(1, 7)))
        texts.append(
            [
                f"x{rng.randrange(3)}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    texts += [shared_prefix + prose(rng, rng.randrange(30)) for _ in range(50)]
    texts += [prose(rng, rng.randrange(1, 60), vocabulary=2) for _ in range(50)]
    texts += [base] * 30 + [prose(rng, 80) for _ in range(20)]
    texts = [" ".join(words) for words in texts] + [
        None,
        None,
        "",
        " \n\t",
        "A b",
        "a\vB ",
        "É",
        "é",
        "a b",
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    rows = list(zip(ids, texts))
    text_a = " ".join(prose(rng, 50))
    text_b = " ".join(prose(rng, 50))
    id_edge_cases = [
        (ids[30], text_a),
        (5000, f"{text_a} x"),
        (None, text_b),
        (None, f"{text_b} x"),
        (None, texts[40]),
    ]
    return [*rows, *rows[:9], *id_edge_cases]


@pytest.mark.parametrize(
    ("threshold", "block_numbers", "broadcast_bytes"),
    [(0.75, 4096, 0), (0.6, 1 << 18, 1 << 20)],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, threshold, block_numbers, broadcast_bytes
):
    monkeypatch.setattr(linking, "BLOCK_NUMBERS", block_numbers)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = edge_case_corpus()
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles_of(text) for _, text in rows]

    def is_similar(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= round(
            100 * threshold
        ) * len(sets[a] | sets[b])

    expected = [
        (i, len(s), *node_stats)
        for i, s, node_stats in zip(ids, sets, brute_force_components(ids, is_similar))
    ]
    result = find_jaccard_components(
        with_clashing_columns(documents(spark, rows)).repartition(3), threshold
    )
    assert_same_rows(collect_rows(result), expected)


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(2)
    words = prose(rng, 200_000)
    short_text = " ".join(prose(rng, 40))
    rows = [
        (4, " ".join(words), "first"),
        (
            6,
            " ".join(prose(rng, 20_000) + words[20_000:]),
            "same but for its beginning",
        ),
        (8, " ".join(words[:100_000] + prose(rng, 100_000)), "only begins alike"),
        (None, short_text, "no id"),
        (9, short_text, "b"),
        (9, short_text, "a"),
        (1, "a b c d e f g", "three of four shingles"),
        (2, "a b c d e f g h", "exactly at the threshold"),
        (11, None, "no text"),
        (12, "", "empty"),
        (12, "", "empty"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows, "note string"))
    )
    expected = [rows[i] for i in (6, 0, 2, 5, 8, 9)]
    assert collect_rows(deduplicated_df, "doc_id", "text", "note", "key") == [
        (*row, "untouched") for row in expected
    ]


def test_empty_input_returns_no_rows_and_low_threshold_is_rejected(spark):
    assert collect_rows(find_jaccard_components(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(documents(spark, []), threshold=0.5)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb É\n\x0b\x1c ", max_size=40), min_size=1, max_size=6
    )
)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    hashed = [
        set(shingles)
        for shingles in build_shingle_sets(pa.array([None, *texts], pa.string())[1:], 5)
    ]
    unhashed = [shingles_of(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None, max_examples=300)
@given(
    common=st.integers(1, 700),
    split=st.floats(0, 1),
    bits=st.sampled_from([58, 63]),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_segment_key(common, split, bits, seed):
    """Also cover skew: hashes with fewer bits fall into only a few segments, producing sparse sketches."""
    bands = SizeBands(Fraction(3, 4))
    n_differences = common // 3
    hashes = np.random.default_rng(seed).integers(
        -(2**bits), 2**bits - 1, common + n_differences
    )
    split_index = round(split * n_differences)
    pair = np.sort(hashes[: split_index + common]), np.sort(hashes[split_index:])
    assert hamming_distances(pair[:1], pair[1:])[0, 0] <= n_differences

    tolerances = [dict(bands.tolerances(len(shingles))) for shingles in pair]
    band = min(max(by_band) for by_band in tolerances)
    keys_a, keys_b = (
        set(bands.segment_keys(shingles, band, by_band[band]))
        for shingles, by_band in zip(pair, tolerances)
    )
    assert keys_a & keys_b
    assert (
        len(keys_a - keys_b) <= tolerances[0][band]
        and len(keys_b - keys_a) <= tolerances[1][band]
    )
