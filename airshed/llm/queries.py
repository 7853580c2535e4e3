"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from airshed.llm.embedding_dedup import find_embedding_components
from airshed.llm.html_extraction import extract_main_text
from airshed.llm.jaccard_join import find_jaccard_components
from airshed.llm.licences import built_in_catalogue, scan_licences
from airshed.llm.line_dedup import drop_repeated_lines
from airshed.llm.mixing import MixConfig, plan_mix
from airshed.llm.packing import fill_sequences, pack_documents, compute_sequence_costs
from airshed.llm.quality import grade_documents, train_grade_model
from airshed.llm.tables import CLEAN, read_corpus, read_ratings
from airshed.llm.tokenizer import Tokenizer
from airshed.llm.warc import read_archives, resolve_revisits, write_archives
from airshed.workspace import materialize, new_run_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
# The first token ID beyond the vocabulary, so it never occurs in encoded text.
PADDING = 50_256


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in documents with lower IDs, and return line counts and a checksum of each remaining text."""
    cleaned = drop_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new WARC archives, read them back, and return each record's metadata."""
    archive_dir = new_run_folder(spark, "warc")
    write_archives(
        read_corpus(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    records = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    metadata_columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    index = materialize(
        records.select(*metadata_columns, "status", "record_id", "refers_to_record")
    )
    return resolve_revisits(index, "payload_bytes").select(
        *metadata_columns, "refers_to", "status"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens, and return the placements and sequences.

    There is one row per piece. The row at `offset` 0 of each sequence holds the whole sequence's padded `tokens`.
    """
    documents = read_corpus(spark, data_dir, "documents")
    tokenizer = Tokenizer.load()
    placements = materialize(
        pack_documents(documents, tokenizer.count("text"), compute_sequence_costs())
    )
    sequences = fill_sequences(placements, documents, tokenizer.encode("text"), PADDING)
    pieces = sequences.selectExpr(
        "sequence_id", "tokens", "bigint(size(tokens)) AS capacity", "inline(pieces)"
    )
    return pieces.select(
        *placements.columns, when(col("offset") == 0, col("tokens")).alias("tokens")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links, at Jaccard similarity >= 0.75 on five-word shingles."""
    return find_jaccard_components(read_corpus(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade on the toxic/junk/clean scale, and whether it is classified as clean."""
    documents = read_corpus(spark, data_dir, "documents")
    graded = grade_documents(
        documents, train_grade_model(documents, read_ratings(spark, data_dir)), CLEAN
    )
    return graded.select(
        "doc_id", "score", "expected_grade", "tail_probability", "selected"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and the licence notices found in its lines and paragraphs."""
    return scan_licences(
        read_corpus(spark, data_dir, "documents"), built_in_catalogue(spark)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word spans sampled from each document for the training mix."""
    return plan_mix(read_corpus(spark, data_dir, "documents"), TRAINING_MIX)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and links, at cosine similarity >= 0.95."""
    return find_embedding_components(read_corpus(spark, data_dir, "embeddings"))
