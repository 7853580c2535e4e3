"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
returns exactly the columns of `documents`. Each stage's output is materialized as Parquet, so losing an executor only
requires recomputing part of one stage. Nulls, ties and duplicate rows are handled as documented by each stage's
operator, and all stages accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from airshed.llm.jaccard_join import drop_near_duplicates
from airshed.llm.line_dedup import drop_repeated_lines
from airshed.llm.mixing import mix_documents
from airshed.llm.packing import pack_documents, compute_sequence_costs
from airshed.llm.quality import grade_documents, train_grade_model
from airshed.llm.queries import TRAINING_MIX
from airshed.llm.tables import CLEAN, read_corpus, read_ratings
from airshed.llm.tokenizer import Tokenizer
from airshed.llm.words import WORD
from airshed.session import build_session
from airshed.workspace import new_run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents and filter out likely junk or toxic documents.

    If no documents are labeled, all are kept.
    """
    model = train_grade_model(docs, read_ratings(spark, sf_dir))
    return grade_documents(docs, model, CLEAN).filter("selected").select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it.

    Documents that have lines removed and no words remaining are dropped.
    """
    deduped_df = drop_repeated_lines(docs).filter(
        (col("n_dropped") == 0) | col("text").rlike(WORD)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the target source proportions."""
    return mix_documents(docs.select(COLUMNS), TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicate rows, into training sequences."""
    return pack_documents(
        docs, Tokenizer.load().count("text"), compute_sequence_costs()
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence assignment of each document chunk.

    Each stage writes to `<output_dir>/<stage>`, which must not already exist. `output_dir` defaults to a new run
    directory under the session's shared directory.
    """
    output_dir = output_dir or new_run_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_df = stage_fn(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data, options.out)
