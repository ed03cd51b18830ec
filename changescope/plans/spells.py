"""Pre-aggregate activity into spells: sets of days with the same repository, week, month and category.

This is the finest grain the marts need. A spell takes its date, labels and counters from its last day and holds totals
over all its days. A single day is therefore also a valid spell, and spells can be merged in any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import month_start, week_start, weekday_bit
from changescope.vocabulary import DATE_COL, REPO_ID_COL

_PERIOD_END_COLUMNS = (
    "repo_full_name",
    "priority",
    "stars",
    "forks",
    "open_issues",
    "days_since_push",
    "is_stale",
)
# Maps each metric to its single-day expression and the aggregate function used to merge it.
_AGGREGATIONS = {
    "days_observed": ("1L", "sum"),
    "stars_gained": ("stars_delta_day", "sum"),
    "was_stale": ("is_stale", "bool_or"),
    "idle_days": ("bigint(days_since_push)", "sum"),
    "idle_known": ("nvl2(days_since_push, 1L, 0L)", "sum"),
}


def to_single_day_spells(signals_df: DataFrame) -> DataFrame:
    """Convert each row of daily signals to a single-day spell."""
    metrics = (
        F.expr(daily_expr).alias(name)
        for name, (daily_expr, _) in _AGGREGATIONS.items()
    )
    return signals_df.select(
        REPO_ID_COL,
        "category",
        DATE_COL,
        *_PERIOD_END_COLUMNS,
        *metrics,
        weekday_bit(DATE_COL).alias("weekdays"),
    )


def merge_spells(spells_df: DataFrame) -> DataFrame:
    """Aggregate spells to one row per repository, category, week and month without changing the resulting marts."""
    return (
        spells_df.groupBy(
            REPO_ID_COL,
            "category",
            week_start(DATE_COL).alias("week"),
            month_start(DATE_COL).alias("month"),
        )
        .agg(
            F.max(DATE_COL).alias(DATE_COL),
            *(
                F.max_by(column, DATE_COL).alias(column)
                for column in _PERIOD_END_COLUMNS
            ),
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, (_, agg_func) in _AGGREGATIONS.items()
            ),
            F.bit_or("weekdays").alias("weekdays"),
        )
        .drop("week", "month")
    )
