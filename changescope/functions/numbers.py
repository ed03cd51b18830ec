"""Exact ratio calculation and decimal formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName, as_column


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return the ratio of two integer SQL expressions as a decimal, rounded half away from zero.

    The result is null unless the denominator is positive. Integer arithmetic rounds ties exactly, unlike
    doubles, and avoids the cost of a decimal division on every row.
    """
    num_sql = f"bigint({numerator})"
    denom_sql = f"bigint({denominator})"
    scaled_ratio = f"({num_sql} * {2 * 10**scale} + if({num_sql} < 0, -{denom_sql}, {denom_sql})) div (2 * {denom_sql})"
    return F.expr(
        f"if({denom_sql} > 0, CAST(({scaled_ratio}) * 1E-{scale}BD AS DECIMAL(18, {scale})), NULL)"
    )


def without_trailing_zeros(number: ColumnOrName) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place: 2.100 -> 2.1, 15.000 -> 15.0."""
    return F.regexp_replace(as_column(number).cast("string"), r"(\.[0-9]+?)0+\z", "$1")
