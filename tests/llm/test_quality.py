import json
import math
import random
from dataclasses import asdict

import numpy as np
import pytest

from airshed.llm.ordinal import fit_cumulative_logit
from airshed.llm.quality import GradeModel, grade_documents, train_grade_model
from airshed.llm.tables import CLEAN, JUNK, TOXIC, read_corpus, read_ratings
from airshed.llm.text_features import SparseRows
from airshed.operators.frames import create_small_df
from tests.compare import collect_records, collect_rows
from tests.llm.corpus import documents, prose, with_clashing_columns

RATINGS_SCHEMA = "doc_id bigint, grade double"
GRADES = (1, 2, 4, 5)


def graded_text(rng, grade):
    """Generate synthetic text in which each higher grade replaces one group of "flaw" tokens with "merit" tokens."""
    markers = [
        f"{'merit' if grade > step else 'flaw'}{step}{n}"
        for step in GRADES[:-1]
        for n in rng.sample("abc", 2)
    ]
    return " ".join(prose(rng, rng.randrange(20, 200)) + markers)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (doc_id, graded_text(rng, grade), grade)
        for doc_id, grade in enumerate(rng.choices(GRADES, k=900))
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows = [row[:2] for row in corpus] + [corpus[0][:2], (None, "no id"), (1000, None)]
    ratings = [(doc_id, grade) for doc_id, _, grade in corpus[:600]]
    ratings += [
        *ratings[:5],
        (None, 9),
        (700, None),
        (701, math.nan),
        (702, math.inf),
        (5000, 9),
        (1000, 1),
    ]
    return train_grade_model(
        with_clashing_columns(documents(spark, rows)),
        create_small_df(spark, ratings, RATINGS_SCHEMA),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1, 0.5])
    thresholds = [-1.5, 0.2, 2]
    dense = rng.standard_normal((20_000, 3))
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(
        np.full(len(dense), 3), np.tile(np.arange(3), len(dense)), dense.ravel()
    )
    fitted_params = fit_cumulative_logit(features, levels, width=3, penalty=0.1)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_predicts_grades_of_held_out_documents(spark, corpus, model):
    assert model.grades == list(GRADES) and model.thresholds == sorted(model.thresholds)
    restored_model = GradeModel(**json.loads(json.dumps(asdict(model))))
    graded = collect_records(
        grade_documents(
            documents(spark, corpus[600:], "grade int"), restored_model, min_grade=3
        )
    )
    assert np.mean([abs(row["expected_grade"] - row["grade"]) for row in graded]) < 0.2
    assert np.mean([row["selected"] == (row["grade"] >= 3) for row in graded]) > 0.98
    assert all(row["selected"] == (row["tail_probability"] >= 0.5) for row in graded)


def test_grades_edge_case_rows_on_full_text(spark, model):
    rng = random.Random(2)
    filler = "word " * 600_000
    rows = [(1, None), (2, ""), (2, ""), (None, "")]
    rows += [(3, filler + graded_text(rng, 1)), (4, filler + graded_text(rng, 5))]
    graded_df = grade_documents(
        with_clashing_columns(documents(spark, rows)), model, min_grade=3
    )
    null, empty, duplicate, low, high, no_id = (
        row[1:] for row in collect_rows(graded_df, "doc_id", "expected_grade", "key")
    )
    assert null == empty == duplicate == no_id and null[1] == "untouched"
    assert 1 <= low[0] < 2 and 4 < high[0] <= 5
    assert collect_rows(grade_documents(documents(spark, []), model, min_grade=3)) == []


def test_predictions_are_constant_with_fewer_than_two_grades(spark, corpus):
    df = documents(spark, corpus[:50], "grade int")

    def get_predictions(ratings, **limits):
        graded_df = grade_documents(
            df, train_grade_model(df, ratings, **limits), min_grade=3
        )
        return set(
            collect_rows(graded_df, "expected_grade", "tail_probability", "selected")
        )

    assert get_predictions(create_small_df(spark, [], RATINGS_SCHEMA)) == {
        (None, None, True)
    }
    assert get_predictions(create_small_df(spark, [(1, 2)], RATINGS_SCHEMA)) == {
        (2, 0, False)
    }
    assert (
        len(get_predictions(df, max_examples=1))
        == len(get_predictions(df, max_features=1))
        == 1
    )


def test_selection_rates_on_held_out_sample_data(spark, test_data):
    folder = str(test_data / "sf0.1")
    corpus = read_corpus(spark, folder, "documents")
    ratings = read_ratings(spark, folder)
    trained_model = train_grade_model(corpus, ratings.filter("doc_id % 4 != 0"))
    graded_df = grade_documents(
        corpus.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), trained_model, CLEAN
    )
    rates = dict(
        collect_rows(
            graded_df.selectExpr("grade", "int(selected) AS kept")
            .groupBy("grade")
            .avg("kept")
        )
    )
    assert rates[CLEAN] > 0.98 and rates[JUNK] < 0.03 and rates[TOXIC] < 0.4
