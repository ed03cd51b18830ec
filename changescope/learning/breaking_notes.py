"""Train a classifier on manually reviewed release notes to detect breaking changes that the rules miss."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import date_literal
from changescope.learning.classify import with_probability, words
from changescope.plans.releases import get_latest_release_verdicts
from changescope.sources.inputs import last_observed_day
from changescope.sources.scratch import materialize
from changescope.vocabulary import DATE_COL

_KEY = ["repo_full_name", "release_tag"]
# Feature hashing fixes the number of model weights regardless of vocabulary size.
_NUM_FEATURES = 1 << 16


def build_labelled_notes(
    observations: DataFrame, reviews: DataFrame, test_days: int = 45
) -> DataFrame:
    """Label each release's latest notes with its verdict, holding out those first seen in the last ``test_days``."""
    with_notes = observations.filter(
        "latest_release_tag IS NOT NULL AND latest_release_body IS NOT NULL"
    )
    releases = with_notes.groupBy(
        "repo_full_name", F.expr("latest_release_tag AS release_tag")
    ).agg(
        F.min(DATE_COL).alias("first_seen"),
        F.expr(f"max_by(latest_release_body, ({DATE_COL}, id)) AS notes"),
    )
    in_train_period = F.col("first_seen") <= F.date_sub(
        date_literal(last_observed_day(observations)), test_days
    )
    return (
        releases.join(get_latest_release_verdicts(reviews), _KEY, "left")
        .withColumnRenamed("is_breaking", "label")
        .withColumn(
            "data_split",
            F.when(F.col("label").isNull(), "unlabelled")
            .when(in_train_period, "train")
            .otherwise("test"),
        )
    )


def score_notes(notes: DataFrame) -> DataFrame:
    """Add ``breaking_probability`` from a logistic regression on the unigrams and bigrams of the notes.

    A single sentence can indicate a breaking change regardless of document length, so term frequencies are binary
    and an L1 penalty shrinks the weights of the many uninformative words to zero.
    """
    tokenized = materialize(notes, "notes").withColumn("words", words("notes"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    terms = with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(terms)
    classifier = LogisticRegression(regParam=0.05, elasticNetParam=0.5, maxIter=30)
    return with_probability(features_df, classifier, "breaking_probability").select(
        *_KEY, "first_seen", "label", "data_split", "breaking_probability"
    )
