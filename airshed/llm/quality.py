"""Grade document quality using ordinal regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    size,
    xxhash64,
)

from airshed.llm.batches import to_list_array, text_slices
from airshed.llm.ordinal import fit_cumulative_logit, select_top_features
from airshed.llm.text_features import SparseRows, hashed_features
from airshed.operators.frames import with_column_evaluated_once

_HASH_BUCKETS = 1 << 20
_MIN_WEIGHTS = 256
_EXAMPLES_PER_WEIGHT = 8
_EXAMPLES_PER_PART = 1000
_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, columns array<bigint>, weights array<double>"


@dataclass(frozen=True)
class GradeModel:
    """Ordinal regression model that scores a text as the dot product of its features in `columns` and `weights`.

    The probability of a grade of at least `grades[k + 1]` is sigmoid(score - `thresholds[k]`). All fields are plain
    lists, so the output of `dataclasses.asdict` is JSON-serializable.
    """

    grades: list[float]
    thresholds: list[float]
    columns: list[int]
    weights: list[float]


def train_grade_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 16_000,
    max_features: int = 6_000_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> GradeModel:
    """Fit a cumulative logit model to `ratings` (`doc_id`, `grade`), whose grades are a small set of ordered numbers.

    Training uses a seeded sample of at most `max_examples` ratings, further limited to `max_features` feature entries
    in total; each example is a full text. The most informative features are selected, one per eight examples, and
    `penalty` is the L2 regularisation strength for their weights.

    Ratings without an ID, a finite grade or a matching document are dropped. Duplicate rows count once, while
    different ratings of the same document each count. Null text is treated as empty. With fewer than two distinct
    grades, the model predicts the same result for every text.
    """
    valid_ratings = (
        ratings.selectExpr("doc_id", "double(grade) AS grade")
        .filter("abs(grade) < double('inf')")
        .distinct()
    )
    sampled = valid_ratings.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        sampled.withColumn("draw", xxhash64(lit(seed), "doc_id", "grade"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("draw", "grade", "text")
    )
    schema = "draw bigint, grade double, columns array<int>, values array<float>"
    cumulative_features = F.sum(size("columns")).over(Window.orderBy("draw", "columns"))
    examples = (
        texts.distinct()
        .mapInArrow(_extract_features, schema)
        .withColumn("so_far", cumulative_features)
    )
    training_set = (
        examples.filter(col("so_far") <= max_features)
        .coalesce(1)
        .sortWithinPartitions("grade", "so_far")
    )
    model_rows = training_set.mapInArrow(
        partial(_fit, penalty), _MODEL_SCHEMA
    ).collect()
    return GradeModel(*model_rows[0]) if model_rows else GradeModel([], [], [], [])


def grade_documents(
    documents: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `score`, `expected_grade`, the `tail_probability` P(grade >= `min_grade`), and a `selected` flag.

    A row is selected if that probability is at least `min_probability`. Each row is graded independently on its full
    text, so IDs are ignored and duplicate rows get identical results; null text is treated as empty. A model trained
    on no ratings predicts nulls and selects every row. Empty input returns no rows. Other columns are preserved,
    unless they share a name with one of the four output columns.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(_HASH_BUCKETS)
        weights[model.columns] = model.weights
        scores = [
            hashed_features(texts[chunk], _HASH_BUCKETS).times(weights)
            for chunk in text_slices(texts)
        ]
        return pa.array(np.concatenate([[], *scores]))

    tail_probs = [
        lit(1.0),
        *(1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds),
    ]
    if model.grades:
        expected_grade = sum(
            step * prob
            for step, prob in zip(np.diff(model.grades, prepend=0).tolist(), tail_probs)
        )
        pass_prob = next(
            (
                prob
                for grade, prob in zip(model.grades, tail_probs)
                if grade >= min_grade
            ),
            lit(0.0),
        )
    else:
        expected_grade = pass_prob = lit(None).cast("double")
    selected = coalesce(pass_prob >= min_probability, lit(True))
    scored = with_column_evaluated_once(documents, "score", score("text"))
    return scored.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": pass_prob,
            "selected": selected,
        }
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            sizes, columns, values = hashed_features(
                batch["text"][chunk], _HASH_BUCKETS
            )
            features = {
                "columns": to_list_array(columns, sizes),
                "values": to_list_array(values, sizes),
            }
            yield pa.record_batch(
                {
                    "draw": batch["draw"][chunk],
                    "grade": batch["grade"][chunk],
                    **features,
                }
            )


def _fit(penalty: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a `GradeModel` to a bounded sample sorted by grade, and yield its fields as a single row."""
    if not (batches := list(batches)):
        return
    sample = pa.Table.from_batches(batches)
    grades, starts, levels = np.unique(
        sample["grade"].to_numpy(), return_index=True, return_inverse=True
    )
    feature_mask = weights = thresholds = np.empty(0)
    if len(grades) > 1:
        num_features = max(len(levels) // _EXAMPLES_PER_WEIGHT, _MIN_WEIGHTS)
        chunks_by_level = [
            _iter_sparse_chunks(sample[start:end])
            for start, end in pairwise([*starts, len(levels)])
        ]
        feature_mask = select_top_features(chunks_by_level, _HASH_BUCKETS, num_features)
        features = SparseRows(
            *map(
                np.concatenate,
                zip(
                    *(chunk.only(feature_mask) for chunk in _iter_sparse_chunks(sample))
                ),
            )
        )
        weights, thresholds = fit_cumulative_logit(
            features, levels, num_features, penalty
        )
    fields = {
        "grades": grades,
        "thresholds": thresholds,
        "columns": np.flatnonzero(feature_mask),
        "weights": weights,
    }
    yield pa.record_batch(
        {name: to_list_array(values, [len(values)]) for name, values in fields.items()}
    )


def _iter_sparse_chunks(examples: pa.Table) -> Iterator[SparseRows]:
    for batch in examples.to_batches(_EXAMPLES_PER_PART):
        arrays = (
            batch["columns"].value_lengths(),
            batch["columns"].flatten(),
            batch["values"].flatten(),
        )
        yield SparseRows(*(array.to_numpy() for array in arrays))
