"""Tokenization and scoring helpers shared by the classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName

# Training merges partial sums in arbitrary order. Round away the floating-point noise so results are reproducible.
PROBABILITY_PLACES = 6


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words and exclamation marks, dropping numbers and markup characters."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|!"), 0
    )


def with_probability(
    df: DataFrame, classifier: LogisticRegression, output_col: str
) -> DataFrame:
    """Fit on the labelled training rows and score every row with the probability that the boolean ``label`` is true.

    ``df`` must also have ``features`` and ``data_split`` columns. If either class is missing from the training
    data, fitting is skipped and every row gets the smoothed positive rate.
    """
    train_df = df.filter("data_split = 'train' AND label IS NOT NULL")
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label)"
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    model = classifier.fit(train_df.selectExpr("features", "double(label) AS label"))
    scored_df = model.transform(
        df.withColumnRenamed("label", "known_label")
    ).withColumnRenamed("known_label", "label")
    return scored_df.withColumn(
        output_col, F.round(vector_to_array("probability")[1], PROBABILITY_PLACES)
    )
