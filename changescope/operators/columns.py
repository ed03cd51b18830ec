"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent predicate pushdown from re-evaluating an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression once per reference. The output of
    a single-row generator cannot be inlined, so the underlying parse or scan runs only once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
