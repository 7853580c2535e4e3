"""Tests for the corpus queries against the sample data."""

import html
import re

import pyarrow.parquet as pq
import pytest

from airshed.llm import expected_sql, queries
from airshed.llm.tables import read_corpus
from airshed.llm.tokenizer import Tokenizer
from tests.compare import assert_matches_sql, collect_rows

QUERIES_WITH_EXPECTED_SQL = [
    name.removesuffix("_SQL").lower()
    for name in vars(expected_sql)
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(spark, sample, name):
    sql = getattr(expected_sql, f"{name.upper()}_SQL")
    assert assert_matches_sql(getattr(queries, name)(spark, sample), sample, sql) > 0


def test_main_text_matches_article_element(spark, sample):
    def extract_article_text(page):
        blocks = re.split(
            r"<p>|<br>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_rows(pq.read_table(f"{sample}/pages.parquet"), "page_id", "html")
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert (
        collect_rows(queries.page_main_texts(spark, sample), "page_id", "text")
        == expected
    )


def test_packed_sequences_contain_all_document_tokens(spark, test_data):
    folder = str(test_data / "sf0.001")
    pieces = (
        queries.packed_sequences(spark, folder).toArrow().sort_by("start").to_pylist()
    )
    sequences = {
        piece["sequence_id"]: piece["tokens"]
        for piece in pieces
        if piece["offset"] == 0
    }
    tokens_by_doc = {}
    for piece in pieces:
        tokens = sequences[piece["sequence_id"]]
        assert len(tokens) == piece["capacity"]
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            tokens[piece["offset"] :][: piece["length"]]
        )
    encoded_df = read_corpus(spark, folder, "documents").select(
        "doc_id", Tokenizer.load().encode("text")
    )
    assert (
        tokens_by_doc
        == {doc_id: ids for doc_id, ids in encoded_df.collect() if ids}
        != {}
    )
    non_padding_count = sum(
        len(tokens) - tokens.count(queries.PADDING) for tokens in sequences.values()
    )
    assert non_padding_count == sum(map(len, tokens_by_doc.values()))


def test_documents_with_licence_notices_match_reference_regex(spark, sample):
    texts = collect_rows(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    pattern = r"(?m)^(This work is licensed|Licensed|Released) under [^.]*(\.0)?\.$|^All rights reserved\.$"
    notices_df = queries.document_licences(spark, sample).filter("size(notices) > 0")
    assert (
        collect_rows(notices_df, "doc_id")
        == [(doc_id,) for doc_id, text in texts if re.search(pattern, text)]
        != []
    )
