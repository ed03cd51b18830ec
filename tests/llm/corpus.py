"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def mutate_words(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` random word substitutions, insertions or deletions."""
    mutated = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(mutated))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        mutated[index : index + num_removed] = words(rng, num_added)
    return mutated


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def collect_column(df: DataFrame, column: str, order_by: str = "doc_id") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]
