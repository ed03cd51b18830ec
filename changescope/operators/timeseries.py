"""Time series operators for a log with at most one row per key and day.

Rows per key are bounded by the number of calendar dates, so these windows cannot skew. They all share the same
partitioning and ordering, so chaining the operators costs a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import utc_date
from changescope.functions.numbers import rounded_ratio


def date_ordered_window(key: str, date_col: str) -> str:
    """Return a SQL window specification partitioned by ``key`` and ordered by ``date_col`` ascending."""
    return f"PARTITION BY `{key}` ORDER BY `{date_col}`"


def with_previous(
    df: DataFrame, key: str, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_{column}``, the value at the key's previous observation, regardless of date gaps."""
    window = date_ordered_window(key, date_col)
    return df.selectExpr(
        "*",
        *(
            f"lag(`{column}`) OVER ({window}) AS `previous_{column}`"
            for column in columns
        ),
    )


def with_value_changes(
    df: DataFrame, key: str, date_col: str, column: str, flag_col: str
) -> DataFrame:
    """Add ``previous_{column}`` and ``flag_col``, which flags non-null values that differ from the previous value.

    A key's first row is never flagged, because an initial value does not count as a change.
    """
    window = date_ordered_window(key, date_col)
    previous = f"lag(`{column}`) OVER ({window})"
    has_previous = f"lag(`{date_col}`) OVER ({window}) IS NOT NULL"
    return df.selectExpr(
        "*",
        f"{previous} AS `previous_{column}`",
        f"{has_previous} AND `{column}` IS NOT NULL AND `{column}` IS DISTINCT FROM {previous} AS `{flag_col}`",
    )


def with_rising_edges(
    df: DataFrame, key: str, date_col: str, edges: Mapping[str, str]
) -> DataFrame:
    """For each ``{edge: flag}``, mark the rows where the flag goes from false to true. Null is not treated as false."""
    window = date_ordered_window(key, date_col)
    return df.selectExpr(
        "*",
        *(
            f"(`{flag}` AND NOT lag(`{flag}`) OVER ({window})) IS TRUE AS `{edge}`"
            for edge, flag in edges.items()
        ),
    )


def with_deltas(df: DataFrame, key: str, date_col: str, metric: str) -> DataFrame:
    """Add ``{metric}_delta_day`` (change since the previous observation) and ``days_of_history`` (running row count)."""
    window = date_ordered_window(key, date_col)
    return df.selectExpr(
        "*",
        f"bigint(`{metric}`) - lag(`{metric}`) OVER ({window}) AS `{metric}_delta_day`",
        f"bigint(row_number() OVER ({window})) AS days_of_history",
    )


def with_growth(
    df: DataFrame, key: str, date_col: str, metric: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add the growth of a counter over trailing calendar windows. Requires the ``days_of_history`` column.

    For each named span of N days, adds ``{span}_gain`` and ``{span}_elapsed`` (in days), measured from the earliest
    observation at most N days back. The gain is null if the key has fewer than N observations so far or no days
    have elapsed.

    The earliest row inside a window is found as the successor of the last row before it. This uses an expanding
    frame, which Spark evaluates in constant time per row, whereas a sliding frame would rescan all N days.
    """
    window = date_ordered_window(key, date_col)
    current_point = f"struct(`{date_col}` AS day, bigint(`{metric}`) AS value)"
    next_point = f"struct(lead(`{date_col}`) OVER ({window}) AS day, bigint(lead(`{metric}`) OVER ({window})) AS value)"
    start_exprs, growth_exprs = [], []
    for span, days in spans.items():
        preceding_window = (
            f"{window} RANGE BETWEEN UNBOUNDED PRECEDING AND {days + 1} PRECEDING"
        )
        start_col = f"`_{span}_start`"
        has_enough_history = (
            f"days_of_history >= {days} AND {start_col}.day < `{date_col}`"
        )
        start_exprs.append(
            f"coalesce(last(_next) OVER ({preceding_window}), first(_point) OVER ({window})) AS {start_col}"
        )
        growth_exprs.append(
            f"datediff(`{date_col}`, {start_col}.day) AS `{span}_elapsed`"
        )
        growth_exprs.append(
            f"if({has_enough_history}, _point.value - {start_col}.value, NULL) AS `{span}_gain`"
        )
    return (
        df.selectExpr("*", f"{current_point} AS _point", f"{next_point} AS _next")
        .selectExpr("*", *start_exprs)
        .selectExpr("*", *growth_exprs)
        .drop("_point", "_next", *(f"_{span}_start" for span in spans))
    )


def velocity(span: str) -> Column:
    """Return the growth per day for a span from :func:`with_growth`, rounded to three decimal places."""
    return rounded_ratio(f"`{span}_gain`", f"`{span}_elapsed`", 3)


def is_spike(recent: str, baseline: str, multiplier: float) -> Column:
    """Return whether the ``recent`` growth rate exceeds ``multiplier`` times a positive ``baseline`` rate.

    Both name spans from :func:`with_growth`. The rates are compared by cross-multiplication to avoid rounding errors.
    """
    return F.expr(
        f"""`{baseline}_gain` > 0
            AND `{recent}_gain` * `{baseline}_elapsed` > {multiplier} * `{baseline}_gain` * `{recent}_elapsed`"""
    )


def with_staleness(
    df: DataFrame,
    date_col: str,
    last_active_col: str,
    threshold_days: int,
    idle_days_col: str,
) -> DataFrame:
    """Add the days since the ``last_active_col`` timestamp and an ``is_stale`` flag. Both are null for a null timestamp."""
    idle_days = F.datediff(date_col, utc_date(last_active_col))
    return df.withColumns(
        {idle_days_col: idle_days, "is_stale": idle_days >= threshold_days}
    )
