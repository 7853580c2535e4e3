"""Schemas and readers for the corpus tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

TOXIC, JUNK, CLEAN = 0, 1, 2


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, widening narrower numeric types."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as an ordinal `grade`: toxic, non-toxic junk or clean, or null if they are inconclusive."""
    grade_expr = f"CASE WHEN toxic = 1 THEN {TOXIC} WHEN toxic = 0 THEN decode(quality, 0, {JUNK}, 1, {CLEAN}) END"
    return read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{grade_expr} AS grade"
    )
