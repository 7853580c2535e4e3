import random

import pytest
from pyspark.sql.functions import col

from airshed.llm import fingerprints as fp
from airshed.operators.frames import create_small_df
from tests.compare import collect_records, collect_rows
from tests.llm.corpus import (
    documents,
    jaccard,
    prose,
    shingles_of,
    with_clashing_columns,
)


def estimate_similarities(spark, pairs, k):
    """For each pair (a, b), estimate the Jaccard similarity, the containment of a in b, and the shingle count of a."""
    pairs_df = create_small_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "n int, a string, b string",
    )
    sketches_df = pairs_df.withColumns(
        {name: fp.sketch_text(col(name), k) for name in "ab"}
    )
    a, b = col("a"), col("b")
    estimates = {
        "r": fp.estimate_jaccard(a, b, k),
        "c": fp.estimate_containment(a, b, k),
        "s": fp.estimate_shingle_count(a, k),
    }
    estimate_columns = [column.alias(name) for name, column in estimates.items()]
    return [row[1:] for row in collect_rows(sketches_df.select("n", *estimate_columns))]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [("a b c d e f g", "A  b\nc d e f g h"), ("a b", "a b c"), ("É", "é")]
    pairs += [(None, " "), ("", "a"), ("a", None)]
    assert estimate_similarities(spark, pairs, 128) == [
        (0.75, 1, 3),
        (0, 0, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    rng, pairs = random.Random(1), []
    for _ in range(40):
        words = prose(rng, 6000)
        pairs.append(
            (
                " ".join(words[: rng.randrange(2500, 6000)]),
                " ".join(words[rng.randrange(3000) :]),
            )
        )
    errors = []
    for pair, (similarity, containment, count) in zip(
        pairs, estimate_similarities(spark, pairs, 256)
    ):
        a, b = map(shingles_of, pair)
        errors.append(
            (
                similarity - jaccard(a, b),
                containment - len(a & b) / len(a),
                count / len(a) - 1,
            )
        )
    for metric_errors in zip(*errors):
        assert (
            max(map(abs, metric_errors)) < 0.2
            and abs(sum(metric_errors) / len(metric_errors)) < 0.03
        )


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = prose(random.Random(2), 300_000)
    # Chunks overlap by four words so that no shingle is lost at a chunk boundary.
    chunks = [
        (None, " ".join(words[start : start + 7004]))
        for start in range(0, len(words), 7000)
    ]
    rows = [*chunks, *chunks[:3], (None, None), (1, " ".join(words)), (2, "")]
    sketches_df = fp.fingerprint_documents(documents(spark, rows))
    (_, full_sketch), (_, empty_sketch), (_, merged_sketch) = collect_rows(
        fp.merge_sketches_by_key(sketches_df, "doc_id")
    )
    assert (
        merged_sketch == full_sketch == sketches_df.filter("doc_id = 1").first().sketch
    )
    assert len(full_sketch) == fp.SKETCH_SIZE and empty_sketch == []


def test_fingerprints_depend_only_on_text_and_round_trip(spark):
    text = " ".join(prose(random.Random(3), 30))
    df = with_clashing_columns(
        documents(spark, [(1, text), (1, text), (None, text), (2, None), (3, "")])
    )
    result = collect_records(
        fp.fingerprint_documents(df).withColumn(
            "read", fp.from_fingerprint(col("fingerprint"))
        )
    )
    assert sorted(
        len(fingerprint) for fingerprint in {row["fingerprint"] for row in result}
    ) == [0, 26 * 16]
    assert len(result) == 5 and all(
        row["read"] == row["sketch"] and row["key"] == "untouched" for row in result
    )
    assert collect_rows(fp.fingerprint_documents(documents(spark, []))) == []
    with pytest.raises(ValueError, match="two hashes"):
        fp.fingerprint_documents(df, k=1)
