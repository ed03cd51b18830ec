"""Detect missing dates in each key's daily time series.

Gaps are derived from the date difference between consecutive rows. The cost scales with the amount of missing data,
and no cross join of all keys and dates is needed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import date_literal
from changescope.operators.timeseries import date_ordered_window


def with_following_gap(
    df: DataFrame, key_col: str, date_col: str, end_date: date | None
) -> DataFrame:
    """Add ``days_missing``, the length of the gap after each row. A key's final gap runs through ``end_date``."""
    next_date = F.expr(
        f"lead(`{date_col}`) OVER ({date_ordered_window(key_col, date_col)})"
    )
    return df.withColumn(
        "days_missing",
        F.datediff(F.coalesce(next_date - 1, date_literal(end_date)), date_col),
    )


def get_gap_spans(df: DataFrame, date_col: str) -> DataFrame:
    """Convert each row followed by a gap into a date span from ``first_missing`` to ``last_missing``."""
    bounds = {
        "first_missing": F.date_add(date_col, 1),
        "last_missing": F.date_add(date_col, "days_missing"),
    }
    return df.filter("days_missing > 0").withColumns(bounds).drop(date_col)


def explode_missing_days(spans: DataFrame) -> DataFrame:
    """Explode each gap span into one row per ``missing_date``."""
    return spans.selectExpr(
        "*", "explode(sequence(0, days_missing - 1)) AS _offset"
    ).selectExpr(
        "* EXCEPT (_offset)", "date_add(first_missing, _offset) AS missing_date"
    )
