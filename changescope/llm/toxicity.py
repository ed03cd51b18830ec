"""Score documents for toxicity with a CNN classifier and flag them using per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changescope.llm.frames import (
    left_join_results,
    fit_in_task,
    labelled_sample,
    map_slices,
    sanitize_utf8,
)
from changescope.llm.text_cnn import CnnSettings, PackedCnn, train_cnn
from changescope.operators.keyed import union_all
from changescope.operators.sieve import apply_bloom_filter
from changescope.sources.scratch import materialize

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 1000


def _select_valid_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    return (
        labels.select(id_col, F.col(label_col).cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )


def _fit(sample: DataFrame, settings: CnnSettings) -> PackedCnn:
    params = fit_in_task(
        sample,
        lambda texts, labels: PackedCnn.of(
            train_cnn(texts, labels, settings), settings.seed
        ),
    )
    return PackedCnn(**params)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> PackedCnn:
    """Train a toxicity classifier from ``labels``, which mark document ids as 1 (toxic) or 0.

    The model is fitted on a sample of untruncated texts, capped at ``max_rows`` rows and ``max_bytes`` of text. Labels
    with a null id or any other value are ignored. Duplicate labels count once, and conflicting labels count once each.
    With no labels, the model gives every text a low score.
    """
    sample = labelled_sample(
        docs,
        _select_valid_labels(labels, id_col, label_col),
        max_rows,
        max_bytes,
        id_col,
        text_col,
    )
    return _fit(sample, settings)


def score_toxicity(
    docs: DataFrame, model: PackedCnn, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on the row's full text. Does not shuffle.

    Null, empty and wordless texts get the score of a text that activates no convolutional filter. The output has one
    row per input row, including duplicates, so empty input produces empty output. Other columns pass through
    unchanged, including nulls, but an existing ``score`` column is overwritten.
    """
    return docs.withColumn(
        "score", map_slices(sanitize_utf8(text_col), lambda: model.score, "double")
    )


def out_of_fold_scores(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 3,
    settings: CnnSettings = CnnSettings(),
    max_rows: int = 10_000,
    max_bytes: int = 24 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Score each labelled document with a model that was not trained on it or on a duplicate of it.

    This lets every label be used both to train the final model and to calibrate its thresholds. Texts are assigned to
    folds by hash, and each model is fitted on the other folds of :func:`fit_toxicity`'s sample. A few unlabelled
    documents (Bloom filter false positives) may also be scored. Rows are handled as in :func:`score_toxicity`, except
    that the text column is dropped.
    """
    if folds < 2:
        raise ValueError("there must be at least two folds")
    valid_labels = _select_valid_labels(labels, id_col, label_col)
    labelled_docs = apply_bloom_filter(
        docs, valid_labels.withColumnRenamed("id", id_col), [id_col]
    )
    sample = materialize(
        labelled_sample(docs, valid_labels, max_rows, max_bytes, id_col, text_col),
        "labelled-sample",
    )

    def score_fold(fold: int) -> DataFrame:
        model = _fit(sample.filter(F.pmod("text_hash", F.lit(folds)) != fold), settings)
        holdout_docs = labelled_docs.filter(
            F.pmod(F.xxhash64(text_col), F.lit(folds)) == fold
        )
        return materialize(
            score_toxicity(holdout_docs, model, text_col).drop(text_col), "fold-scores"
        )

    return union_all(map(score_fold, range(folds)))


def calibrate_thresholds(
    scored_docs: DataFrame,
    labels: DataFrame,
    pooled_examples: float = 10,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> DataFrame:
    """Return a ``threshold`` and an ``examples`` count for each ``lang`` with at least one scored, labelled row.

    The scores should come from :func:`out_of_fold_scores`. A language's own threshold maximizes F1. Ties are resolved
    by taking the median, which falls midway between well-separated classes. The result is a weighted average of that
    threshold and the best threshold pooled over all languages, with weights ``examples`` (the minority class count)
    and ``pooled_examples``. A language thus moves from the pooled threshold towards its own as it gains labels.

    Rows with a null language contribute to the pooled threshold but get no output row. The result is empty unless both
    classes are present. Rows are pre-aggregated into score bins so that a frequent language does not become a hot key.
    """
    examples = (
        scored_docs.select(id_col, lang_col, "score")
        .toDF("id", "lang", "score")
        .dropna(subset="score")
    )
    bins = (
        examples.join(_select_valid_labels(labels, id_col, label_col).distinct(), "id")
        .withColumn("lang", F.expr("explode(array_distinct(array(lang, NULL)))"))
        .groupBy("lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin"))
        .agg(
            F.expr("count_if(label = 1) AS toxic"),
            F.expr("count_if(label = 0) AS clean"),
        )
    )
    lang_window = Window.partitionBy("lang")
    bin_desc_window = lang_window.orderBy(F.desc("bin"))
    true_positives = F.sum("toxic").over(bin_desc_window)
    false_positives = F.sum("clean").over(bin_desc_window)
    candidates = bins.select(
        "lang",
        # All thresholds down to the next non-empty bin flag the same rows.
        F.sequence(F.lead("bin", default=-1).over(bin_desc_window) + 1, "bin").alias(
            "steps"
        ),
        (
            2
            * true_positives
            / (true_positives + false_positives + F.sum("toxic").over(lang_window))
        ).alias("f1"),
        F.least(
            F.sum("toxic").over(lang_window), F.sum("clean").over(lang_window)
        ).alias("examples"),
    )
    best = (
        candidates.withColumn("best", F.max("f1").over(lang_window))
        .filter("f1 = best")
        .selectExpr("lang", "examples", "explode(steps) AS step")
        .groupBy("lang", "examples")
        .agg((F.median("step") / _THRESHOLD_STEPS).alias("own"))
    )
    best = materialize(best, "best-thresholds")
    pooled = best.filter("lang IS NULL AND examples > 0").agg(F.max("own")).scalar()
    weight = F.coalesce(
        F.try_divide("examples", F.col("examples") + pooled_examples), F.lit(0)
    )
    return best.select(
        "lang",
        (weight * F.col("own") + (1 - weight) * pooled).alias("threshold"),
        "examples",
    ).dropna()


def flag_toxic(
    scored_docs: DataFrame,
    thresholds: DataFrame,
    default: float = 0.3,
    lang_col: str = "lang",
) -> DataFrame:
    """Add each row's language ``threshold`` and a ``flagged`` column that is true when ``score >= threshold``.

    Languages that are null or have no threshold fall back to ``default``. Rows and other columns pass through as in
    :func:`score_toxicity`.
    """
    lang_thresholds = materialize(thresholds.select("lang", "threshold"), "thresholds")
    return (
        left_join_results(scored_docs, F.col(lang_col), lang_thresholds, on="lang")
        .withColumn("threshold", F.coalesce("threshold", F.lit(default)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
