"""Tests for toxicity scoring. The texts use made-up words in place of abusive language."""

import pickle
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from changescope.llm import text_cnn
from changescope.llm.text_cnn import CnnSettings, train_cnn
from changescope.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    out_of_fold_scores,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_column,
    documents,
    make_numbered_documents,
    prose,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_CNN_SETTINGS = CnnSettings(buckets=1 << 16)


def make_text_with_insults(rng: random.Random, n_insults: int) -> str:
    tokens = words(rng, rng.randint(10, 80)) + [
        rng.choice(["grax", "Thrup"]) + word for word in words(rng, n_insults)
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = make_numbered_documents(
        spark,
        [make_text_with_insults(rng, 3 * (doc_id % 5 == 0)) for doc_id in range(500)]
        + [None],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    labels += [(500, 0), (None, 1), (1, None), (2, 7), (5, 1)]
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), SMALL_CNN_SETTINGS
    )


def test_classifies_held_out_texts_with_unseen_inflections(spark, model):
    rng = random.Random(1)
    labels = np.arange(300) % 3 == 0
    scores = np.array(
        collect_column(
            score_toxicity(
                make_numbered_documents(
                    spark, [make_text_with_insults(rng, 3 * y) for y in labels]
                ),
                model,
            ),
            "score",
        )
    )
    assert np.mean((scores >= 0.3) == labels) >= 0.98


def test_wider_filters_learn_word_order():
    rng, labels = random.Random(2), np.arange(900) % 2
    texts = pa.array(
        [
            f"{prose(rng, 3)} {'zork blip' if label else 'blip zork'} {prose(rng, 3)}"
            for label in labels
        ]
    )
    network = train_cnn(texts[:700], labels[:700], SMALL_CNN_SETTINGS)
    assert (
        np.mean((network.score(texts[700:]).to_numpy() >= 0.5) == labels[700:]) >= 0.95
    )


def test_packed_cnn_serializes_compactly_and_round_trips():
    rng, labels = random.Random(7), np.arange(40) % 2
    network = train_cnn(
        pa.array([make_text_with_insults(rng, 3 * label) for label in labels]),
        labels,
        replace(SMALL_CNN_SETTINGS, steps=20),
    )
    serialized = pickle.dumps(text_cnn.PackedCnn.of(network, SMALL_CNN_SETTINGS.seed))
    assert len(serialized) < network.embeddings.nbytes / 4
    np.testing.assert_equal(vars(pickle.loads(serialized).network), vars(network))


def test_score_is_independent_of_other_texts_in_batch(model):
    rng = random.Random(3)
    texts = [
        make_text_with_insults(rng, 1),
        prose(rng, 9000) + " graxba " + prose(rng, 9000),
        "",
        make_text_with_insults(rng, 0),
    ]
    unbatched_scores = [model.score(pa.array([text]))[0].as_py() for text in texts]
    assert model.score(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, rel=1e-5
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(random.Random(4), 100_000) + " graxba, THRUPDE graxfi"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, "ba de"),
        (None, "ba de"),
    ]
    scored_rows = score_toxicity(
        documents(spark, rows).selectExpr("*", "'old' AS score"), model
    ).collect()
    scores = [row.score for row in sorted(scored_rows, key=lambda row: row.doc_id or 9)]
    assert (
        0 <= scores[0] == scores[1] == scores[2] < 0.3 <= scores[3] <= 1
        and scores[4] == scores[5] < 0.3
    )


@pytest.mark.parametrize("pooled_examples", [0, 10])
def test_language_threshold_is_class_midpoint_shrunk_toward_pooled_threshold(
    spark, pooled_examples
):
    lang_cases = {
        "de": (0.1, 0.2, 9),
        "fr": (0.6, 0.8, 10),
        "es": (0.1, 0.9, 1),
        None: (0.3, 0.5, 200),
    }
    examples = [
        (lang, scores[label], label)
        for lang, (*scores, count) in lang_cases.items()
        for label in (0, 1) * count
    ]
    rows = [
        (doc_id, *example) for doc_id, example in enumerate([*examples, ("it", 0.1, 0)])
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    calibrated = calibrate_thresholds(scored_df, scored_df, pooled_examples)
    flagged = flag_toxic(
        scored_df.selectExpr("*", "9 AS threshold"), calibrated, default=0.45
    ).collect()
    expected = {
        lang: (count * (low + high) / 2 + pooled_examples * 0.4)
        / (count + pooled_examples)
        for lang, (low, high, count) in lang_cases.items()
    }
    thresholds = {row.lang: row.threshold for row in flagged}
    assert thresholds == pytest.approx(
        expected | {"it": 0.4, None: 0.45}, abs=0.001
    ) and len(flagged) == len(rows)
    assert pooled_examples or all(row.flagged == row.toxic for row in flagged)


def test_out_of_fold_scores_have_no_label_leakage(spark):
    rng = random.Random(5)
    texts = [make_text_with_insults(rng, 3 * (i % 3 == 0)) for i in range(60)] * 2

    def compute_scores(flipped_ids):
        labels_df = spark.createDataFrame(
            [(n, int((n % 3 == 0) != (n in flipped_ids))) for n in range(120)],
            LABELS_SCHEMA,
        )
        return collect_column(
            out_of_fold_scores(
                make_numbered_documents(spark, texts),
                labels_df,
                2,
                replace(SMALL_CNN_SETTINGS, steps=20),
            ),
            "score",
        )

    baseline = compute_scores(())
    perturbed = compute_scores((1, 61))
    assert (
        len(baseline) == 120
        and baseline != perturbed
        and baseline[1] == perturbed[1] == perturbed[61]
    )


def compute_reference_probability(model, text: str) -> float:
    buckets = text_cnn._buckets(pa.array(text.split()), len(model.embeddings))
    vectors = [model.embeddings[indices].mean(axis=0) for indices in buckets]
    logit = model.bias[0]
    for taps, bias, weights in zip(model.filters, model.filter_biases, model.weights):
        responses = {
            sum(tap @ vector for tap, vector in zip(taps, vectors[start:]))
            for start in range(len(vectors))
        }
        logit += sum(
            weight * max(peak + bias, 0)
            for weight, peak in zip(weights, sorted(responses, reverse=True))
        )
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_and_gradients_match_finite_differences():
    rng = random.Random(6)
    labels = np.array([0, 1, 1, 0])
    texts = [prose(rng, count) for count in (1, 2, 7, 12)]
    settings = CnnSettings(
        buckets=64, dimensions=3, filters_per_width=1, word_dropout=0
    )
    trainer = text_cnn._Trainer(pa.array(texts), labels, settings)
    param_rng = np.random.default_rng(0)
    params = [
        param_rng.normal(size=param.shape) for param in vars(trainer.model).values()
    ]
    params[1] *= trainer.model.filters != 0
    trainer.model = model = text_cnn.TextCnn(*params)
    probabilities = [compute_reference_probability(model, text) for text in texts]
    assert model.score(pa.array(texts)).to_pylist() == pytest.approx(
        probabilities, rel=1e-5
    )

    def compute_loss() -> float:
        return -np.mean(
            [
                np.log(abs(1 - y - compute_reference_probability(model, text)))
                for text, y in zip(texts, labels)
            ]
        )

    (rows, row_grads, *dense_grads), embedding_grad, base_loss = (
        trainer.gradients(np.arange(4)),
        np.zeros_like(params[0]),
        compute_loss(),
    )
    embedding_grad[rows] = row_grads
    for param, gradient in zip(params, [embedding_grad, *dense_grads], strict=True):
        for idx in zip(*np.nonzero(param)):
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                np.reshape(gradient, param.shape)[idx], abs=1e-5
            )
            param[idx] -= 1e-7


def test_empty_tables(spark):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    untrained_model = fit_toxicity(documents(spark, []), labels_df, SMALL_CNN_SETTINGS)
    scored_df = score_toxicity(
        documents(spark, []).selectExpr("*", "'en' AS lang"), untrained_model
    )
    assert (
        flag_toxic(scored_df, calibrate_thresholds(scored_df, labels_df)).collect()
        == []
    )
    assert untrained_model.score(pa.array(["any text at all"]))[0].as_py() < 0.3
