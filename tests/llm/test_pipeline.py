import random
from collections import Counter

import pytest

import corpus_pipeline
from airshed.llm.tables import CORPUS_SCHEMAS
from airshed.operators.frames import create_small_df
from tests.compare import collect_records, collect_rows
from tests.llm.corpus import prose, with_clashing_columns, split_words

BANNER = "this banner is on many pages"
CLEAN, JUNK = range(120), range(200, 240)
COPY, NEAR_COPY, VERY_LONG = 300, 301, 302


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        create_small_df(spark, rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output for a synthetic corpus, adding columns with conflicting names to every input."""
    rng = random.Random(1)

    def make_sentence(num_words):
        return " ".join(
            f"{word} {rng.choice(['the', 'of', 'and'])}"
            for word in prose(rng, num_words // 2)
        )

    texts = {doc_id: f"{make_sentence(200)}\n{BANNER}" for doc_id in CLEAN}
    texts |= {doc_id: f"BUY!! NOW{doc_id}!! " * 100 for doc_id in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: f"and {texts[2]}",
        VERY_LONG: make_sentence(30_000),
        303: None,
        304: "",
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, make_sentence(200), None, None, None)]
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in [*CLEAN[::2], *JUNK[::2]]]
    labels += [(None, None, None), (1, 1, None)]
    folder = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )

    results, path = {}, f"{folder}/documents.parquet"
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, with_clashing_columns(spark.read.parquet(path)), folder
        ).write.parquet(path := f"{folder}/{name}")
        results[name] = collect_records(spark.read.parquet(path))
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_intermediate_stages_return_document_columns(stages):
    assert [list(rows[0]) for rows in stages.values()][:-1] == [
        corpus_pipeline.COLUMNS
    ] * 4


def test_quality_classifier_drops_junk_and_keeps_clean_documents(stages):
    counts = ids(stages["quality_classifier"])
    assert (
        counts.keys() >= {*CLEAN, COPY, NEAR_COPY, VERY_LONG, None}
        and counts.keys().isdisjoint(JUNK)
        and counts[3] == 2
    )


def test_line_dedup_keeps_first_banner_and_drops_emptied_duplicate(stages):
    rows = stages["line_dedup"]
    assert [row["doc_id"] for row in rows if BANNER in row["text"]] == [0]
    assert ids(stages["quality_classifier"]) - ids(rows) == {COPY: 1}
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_jaccard_join_removes_near_and_exact_duplicates(stages):
    assert ids(stages["line_dedup"]) - ids(stages["jaccard_join"]) == {
        NEAR_COPY: 1,
        3: 1,
    }


def test_mixing_upsamples_and_downsamples_sources_by_weight(stages):
    before, after = (
        Counter(row["source"] for row in stages[name])
        for name in ("jaccard_join", "source_mixing")
    )
    assert (
        after["a"] > 2 * before["a"]
        and after["c"] < before["c"]
        and max(ids(stages["source_mixing"]).values()) == 3
    )
    assert all(row in stages["jaccard_join"] for row in stages["source_mixing"])


def test_every_mixed_row_is_packed(stages):
    pieces = stages["best_fit_packing"]
    assert ids(piece for piece in pieces if piece["start"] == 0) == ids(
        stages["source_mixing"]
    )
    assert sum(piece["length"] for piece in pieces) > sum(
        len(split_words(row["text"])) for row in stages["source_mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert (
        collect_rows(
            corpus_pipeline.run(
                spark, write_tables(spark, folder, documents=[], labels=[])
            )
        )
        == []
    )
