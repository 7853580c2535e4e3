import random
from collections import defaultdict

import pytest

from airshed.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    ascii_lower,
    documents,
    with_clashing_columns,
)

BANNER = "Subscribe to our letter"


def brute_force_line_dedup(rows, min_documents, keep_first):
    def line_key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[line_key(line)].add(
                float("inf") if doc_id is None else doc_id
            )

    def should_keep(doc_id, line):
        is_first = keep_first and doc_id == min(doc_ids_by_key[line_key(line)])
        return (
            len(line_key(line)) < 10
            or len(doc_ids_by_key[line_key(line)]) < min_documents
            or is_first
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (
            7,
            f"own words here\n\t{BANNER.upper()} \r\nnine char\nÉCOLE NORMALE\n😀😀😀😀😀\n",
        ),
        (3, f"{BANNER}\nnine char\n{BANNER}\nécole normale\n😀😀😀😀😀"),
        (9, BANNER),
        (10, f" {BANNER}"),
        (11, None),
        (12, ""),
    ]
    assert collect_rows(drop_repeated_lines(documents(spark, rows))) == [
        (3, rows[1][1], 5, 0),
        (7, "own words here\nnine char\nÉCOLE NORMALE\n😀😀😀😀😀\n", 6, 1),
        (9, "", 1, 1),
        (10, rows[3][1], 1, 0),
        (11, "", 1, 0),
        (12, "", 1, 0),
    ]


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (4, False)])
def test_matches_brute_force_on_edge_cases(spark, min_documents, keep_first):
    rng = random.Random(1)
    lines = [f"line number {number}" for number in range(150)] + ["", " ", "short"]

    def generate_text():
        return "\n".join(
            rng.choice([str.upper, str.lower, " {}\v".format])(line)
            for line in rng.choices(lines, k=6)
        )

    rows = [(rng.choice([None, *range(-5, 40)]), generate_text()) for _ in range(80)]
    rows += [
        *rows[:5],
        (100, "only in a repeated row"),
        (100, "only in a repeated row"),
        (None, None),
    ]
    rows += [(101, "\n".join(f"line number {number}" for number in range(60_000)))]
    rows += [
        (102, "\n".join(f"line number {number}" for number in range(30_000, 90_000)))
    ]
    result = drop_repeated_lines(
        documents(spark, rows), min_documents, keep_first=keep_first
    )
    assert_same_rows(
        collect_rows(result),
        list(brute_force_line_dedup(rows, min_documents, keep_first)),
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    df = with_clashing_columns(documents(spark, [(1, BANNER), (2, BANNER)]))
    (second_doc,) = collect_records(drop_repeated_lines(df).filter("doc_id = 2"))
    expected_fields = {"doc_id": 2, "text": "", "n_lines": 1, "n_dropped": 1}
    assert second_doc == dict.fromkeys(CLASHING_NAMES, "untouched") | expected_fields
    assert collect_rows(drop_repeated_lines(documents(spark, []))) == []
