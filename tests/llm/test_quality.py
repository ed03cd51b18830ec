import random

import numpy as np
import pyarrow as pa
import pytest

from changescope.llm import quality
from changescope.llm.optimize import minimize
from changescope.llm.quality import fit_ordinal, fit_quality, grade_quality
from tests.llm.corpus import documents, make_numbered_documents, words

RATINGS_SCHEMA = "doc_id long, grade int"


def make_graded_text(rng: random.Random, grade: int, length: int = 120) -> str:
    """Generate text for a grade from 0 to 3. Lower grades have more uppercase words ending in "!!"."""
    return " ".join(
        word if rng.random() < 0.1 + 0.3 * grade else f"{word.upper()}!!"
        for word in words(rng, length)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_numbered_documents(
        spark, [make_graded_text(rng, doc_id % 4) for doc_id in range(400)]
    )
    ratings = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (2, 9),
        (3, 3),
        (999, 0),
    ]
    return fit_quality(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA), n_grades=4)


def test_predicts_held_out_grades_and_selects_by_tail_probability(spark, model):
    rng, grades = random.Random(1), np.arange(200) % 4
    docs = make_numbered_documents(
        spark, [make_graded_text(rng, grade) for grade in grades]
    )
    graded = grade_quality(docs, model, min_grade=2).toArrow().sort_by("doc_id")
    assert np.all(np.diff(model.thresholds) > 0)
    assert np.mean(np.round(graded["expected_grade"].to_numpy()) == grades) >= 0.95
    assert np.mean(graded["selected"].to_numpy() == (grades >= 2)) >= 0.97


def test_thresholds_equal_cumulative_log_odds_without_features():
    fitted = fit_ordinal(
        pa.array([""] * 97), np.repeat([0, 1, 2], [19, 29, 49]), n_grades=3, penalty=1
    )
    assert fitted.thresholds == pytest.approx([np.log(20 / 80), 0], abs=0.02)


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900])
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3)
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)


def test_handles_edge_case_rows_and_long_text_with_high_quality_prefix(spark, model):
    rng = random.Random(2)
    good_text = make_graded_text(rng, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"{good_text} {make_graded_text(rng, 0, 100_000)}"),
        (None, good_text),
        (None, good_text),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'old' AS selected", "'old' AS tail_probability"
    )
    graded = sorted(
        grade_quality(docs, model).collect(), key=lambda row: row.doc_id or 9
    )
    assert [row.selected for row in graded] == [False] * 4 + [True] * 2
    assert {(row.expected_grade, row.tail_probability) for row in graded[:3]} == {
        (0, 0)
    }
    assert graded[-1] == graded[-2]


def test_fit_and_grade_handle_empty_input(spark):
    untrained = fit_quality(
        documents(spark, []), spark.createDataFrame([], RATINGS_SCHEMA), n_grades=3
    )
    assert grade_quality(documents(spark, []), untrained).collect() == []
    (row,) = grade_quality(
        make_numbered_documents(spark, ["any text"]), untrained
    ).collect()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1, 2 / 3), abs=0.01
    )


def test_objective_matches_reference_loss_and_finite_difference_gradient(monkeypatch):
    rng = random.Random(5)
    grades = np.arange(8) % 4
    objectives = []
    texts = [make_graded_text(rng, grade, 6) for grade in grades]
    monkeypatch.setattr(
        quality,
        "minimize",
        lambda objective, start: objectives.append(objective) or start,
    )
    n_parameters = 3 + len(fit_ordinal(pa.array(texts), grades, 4, penalty=0.3).weights)
    # fit_ordinal adds one featureless example per grade.
    labelled_texts = zip(texts + [""] * 4, [*grades, *range(4)])
    examples = [
        (quality._extract_features(pa.array([text])), grade)
        for text, grade in labelled_texts
    ]
    active_indices = [
        0,
        1,
        2,
        *{3 + bucket for features, _ in examples for bucket in features.buckets},
    ]

    def compute_loss(parameters: np.ndarray) -> float:
        first, second, third = parameters[:3]
        thresholds = np.cumsum([first, np.exp(second), np.exp(third)])
        total = 0.15 * np.sum(parameters[active_indices[3:]] ** 2)
        for features, grade in examples:
            score = sum(
                parameters[3 + bucket] * value
                for bucket, value in zip(features.buckets, features.values)
            )
            tail_probs = [
                1,
                *(1 / (1 + np.exp(threshold - score)) for threshold in thresholds),
                0,
            ]
            total -= np.log(tail_probs[grade] - tail_probs[grade + 1])
        return total

    point = np.zeros(n_parameters)
    point[active_indices] = np.random.default_rng(0).normal(size=len(active_indices))
    value, gradient = objectives[0](point)
    assert value == pytest.approx(compute_loss(point))
    numerical_gradient = [
        (
            compute_loss(point + 1e-7 * (np.arange(n_parameters) == i))
            - compute_loss(point)
        )
        / 1e-7
        for i in active_indices
    ]
    assert gradient[active_indices] == pytest.approx(numerical_gradient, abs=1e-4)
