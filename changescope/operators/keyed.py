"""Deduplicate, upsert and diff DataFrames by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order with all its columns.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles only one row
    per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``order_by`` columns."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert ``updates_df``, replacing existing rows with the same key. Expects one update row per key."""
    return existing_df.join(
        updates_df.select(*keys), list(keys), "left_anti"
    ).unionByName(updates_df)


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two versions of a table with unique, non-null keys.

    Returns the keys, each version's non-key columns as the structs ``old`` and ``new``, and ``action``:
    inserted, deleted, updated or kept. Values are compared with null-safe equality.
    """
    values = F.struct(*(column for column in old_df.columns if column not in keys))
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    return joined_df.selectExpr(
        "*",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                WHEN old <=> new THEN 'kept' ELSE 'updated' END AS action""",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
