"""Suggest a repository's category from its description, topics and primary language."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.text import distinct_items
from changescope.learning.classify import PROBABILITY_PLACES, words
from changescope.operators.skew import salted_join
from changescope.sources.scratch import materialize
from changescope.vocabulary import ASSIGNED_CATEGORIES, REPO_ID_COL

# Additive smoothing applied to every (term, label) count.
_SMOOTHING = 0.5


def build_labelled_profiles(
    latest_repos: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Return each repository's ``terms`` and assigned category. IDs divisible by ``test_modulus`` are held out."""
    terms = F.concat(
        F.array_distinct(words("description")),
        distinct_items("topic_list"),
        F.expr("array('language:' || nvl(primary_language, ''))"),
    )
    label = F.when(F.col("category").isin(*ASSIGNED_CATEGORIES), F.col("category"))
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col(REPO_ID_COL) % test_modulus == 0, "test")
        .otherwise("train")
    )
    return latest_repos.select(
        REPO_ID_COL,
        label.alias("label"),
        split.alias("data_split"),
        terms.alias("terms"),
    )


def _compute_term_log_likelihoods(train_df: DataFrame, labels: list[str]) -> DataFrame:
    """Return each training ``term`` with its log likelihood per label, as ``evidence_0``, ``evidence_1``, ..."""
    columns = [f"evidence_{i}" for i in range(len(labels))]
    by_term = train_df.selectExpr("label", "explode(terms) AS term").groupBy("term")
    counts = by_term.agg(
        *(
            F.count_if(F.col("label") == label).alias(name)
            for label, name in zip(labels, columns)
        )
    )
    counts = materialize(counts, "term_counts")
    totals = counts.select(
        *(F.sum(F.col(name) + _SMOOTHING) for name in columns)
    ).first()
    log_likelihoods = {
        name: F.log((F.col(name) + _SMOOTHING) / total)
        for name, total in zip(columns, totals)
    }
    # Cast to decimal so that sums do not depend on row order.
    return counts.withColumns(
        {name: value.cast("decimal(18, 12)") for name, value in log_likelihoods.items()}
    )


def suggest_categories(profiles: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and its ``confidence`` from a naive Bayes model fitted on the training split.

    The model is stored as a table with one row per term, so there is no limit on vocabulary size.
    """
    profiles = materialize(profiles, "profiles")
    train_df = profiles.filter("data_split = 'train'")
    # Safe to collect: at most one row per assigned category.
    label_counts = dict(sorted(train_df.groupBy("label").count().collect()))
    if not label_counts:
        return profiles.selectExpr(
            "* EXCEPT (terms)",
            "string(NULL) AS suggested_category",
            "double(NULL) AS confidence",
        )
    log_likelihoods = _compute_term_log_likelihoods(train_df, list(label_counts))
    columns = log_likelihoods.columns[1:]
    terms = profiles.selectExpr(
        REPO_ID_COL, "label", "data_split", "explode_outer(terms) AS term"
    )
    scores = (
        F.coalesce(F.sum(name), F.lit(0)) + log(count)
        for name, count in zip(columns, label_counts.values())
    )
    max_score = F.array_max("scores")
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        salted_join(terms, log_likelihoods, ["term"], spread_by=REPO_ID_COL)
        .groupBy(REPO_ID_COL, "label", "data_split")
        .agg(F.array(*scores).alias("scores"))
        .withColumn(
            "suggested_category",
            F.lit(list(label_counts))[F.array_position("scores", max_score) - 1],
        )
        .withColumn("confidence", F.round(1 / softmax_denominator, PROBABILITY_PLACES))
        .drop("scores")
    )
