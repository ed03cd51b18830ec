"""State history (slowly changing dimension, type 2) of a log with at most one row per key and day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.text import sql_text
from changescope.operators.keyed import latest_per_key
from changescope.operators.skew import salted_join
from changescope.operators.timeseries import date_ordered_window, with_previous


@dataclass(frozen=True)
class HistorySpec:
    """Column configuration for an SCD Type 2 history.

    Attributes:
        key: The column that identifies an entity.
        day: The date column.
        tracked: The columns tracked for changes, compared with null-safe equality.
        summaries: Additional columns to keep, each mapped to its per-period aggregate (``min`` or ``max``).
    """

    key: str
    day: str
    tracked: Sequence[str]
    summaries: Mapping[str, str] = field(default_factory=dict)


class FlagChangeTypes(NamedTuple):
    """Change types for a boolean attribute: ``on`` when it becomes true, ``off`` when it becomes false or null."""

    on: str
    off: str


def with_state_changes(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``opens_state``, which flags each key's first row and rows whose tracked columns differ from the previous row.

    The sequence A, B, A produces three states. A missing day does not start a new state.
    """
    window = date_ordered_window(spec.key, spec.day)
    has_changed = " OR ".join(
        f"`{column}` IS DISTINCT FROM lag(`{column}`) OVER ({window})"
        for column in spec.tracked
    )
    return df.selectExpr(
        "*",
        f"lag(`{spec.day}`) OVER ({window}) IS NULL OR {has_changed} AS opens_state",
    )


def with_state_sequence(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``state_sequence``, the running count of ``opens_state`` rows per key."""
    return df.selectExpr(
        "*",
        f"count_if(opens_state) OVER ({date_ordered_window(spec.key, spec.day)}) AS state_sequence",
    )


def collapse_states(
    df: DataFrame,
    spec: HistorySpec,
    last_date_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Aggregate rows by key and ``state_sequence`` into one row per validity period.

    ``valid_to`` is the day before the next period starts, or null for the current period. For pre-aggregated
    rows, ``last_date_col`` holds the last observation date and ``weight_col`` holds the observation count.
    """
    periods = df.groupBy(spec.key, "state_sequence").agg(
        F.expr(f"min(`{spec.day}`) AS valid_from"),
        F.expr(f"max(`{last_date_col or spec.day}`) AS last_observed_date"),
        F.expr(f"sum({weight_col or 1}) AS days_observed_in_state"),
        *(
            F.expr(f"first(`{column}`) IGNORE NULLS AS `{column}`")
            for column in spec.tracked
        ),
        *(
            F.expr(f"{aggregate}(`{column}`) AS `{column}`")
            for column, aggregate in spec.summaries.items()
        ),
    )
    next_start = (
        f"lead(valid_from) OVER ({date_ordered_window(spec.key, 'state_sequence')})"
    )
    return periods.selectExpr(
        "*",
        f"date_sub({next_start}, 1) AS valid_to",
        "state_sequence = 1 AS is_initial_state",
        f"{next_start} IS NULL AS is_current_state",
    )


def state_history(observations: DataFrame, spec: HistorySpec) -> DataFrame:
    """Collapse consecutive observations of the same state into validity periods."""
    return collapse_states(
        with_state_sequence(with_state_changes(observations, spec), spec), spec
    )


def extend_history(
    history: DataFrame, observations: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Incrementally update a history with observations newer than any it already holds for the same key.

    Existing periods are treated as pre-aggregated rows, so their original observations need not be read again.
    """
    common_cols = [spec.key, spec.day, *spec.tracked, *spec.summaries]
    last_date_col = "last_observed_date"
    weight_col = "days_observed_in_state"
    existing_df = history.withColumnRenamed("valid_from", spec.day).select(
        *common_cols, last_date_col, weight_col
    )
    new_df = observations.select(*common_cols).selectExpr(
        "*", f"`{spec.day}` AS {last_date_col}", f"1 AS {weight_col}"
    )
    sequenced_df = with_state_sequence(
        with_state_changes(existing_df.unionByName(new_df), spec), spec
    )
    return collapse_states(sequenced_df, spec, last_date_col, weight_col)


def attribute_changes(
    history: DataFrame, key: str, change_types: Mapping[str, str | FlagChangeTypes]
) -> DataFrame:
    """Return one row per listed attribute that differs from the key's previous period.

    Each row has the new period's columns plus ``changed_attribute``, ``change_type``, and ``before_value`` and
    ``after_value`` cast to strings. All attributes are compared in one pass over the history.
    """

    def build_stack_row(attribute: str, change_type: str | FlagChangeTypes) -> str:
        if isinstance(change_type, FlagChangeTypes):
            label = f"if(`{attribute}`, {sql_text(change_type.on)}, {sql_text(change_type.off)})"
        else:
            label = sql_text(change_type)
        return f"{sql_text(attribute)}, {label}, string(`previous_{attribute}`), string(`{attribute}`)"

    stack_args = ", ".join(build_stack_row(*item) for item in change_types.items())
    return (
        with_previous(history, key, "state_sequence", list(change_types))
        .filter("state_sequence > 1")
        .selectExpr(
            "*",
            f"stack({len(change_types)}, {stack_args}) AS (changed_attribute, change_type, before_value, after_value)",
        )
        .filter("before_value IS DISTINCT FROM after_value")
        .drop(*(f"previous_{attribute}" for attribute in change_types))
    )


def state_as_of(
    history: DataFrame,
    probes: DataFrame,
    key: str,
    date_col: str,
    probe_id_col: str,
    tie_break: str,
) -> DataFrame:
    """Point-in-time join each probe row to the period valid for its ``key`` and date. Unmatched rows get nulls.

    Overlapping periods are resolved by the latest ``valid_from``, then the highest ``tie_break``. The range join
    uses only distinct (key, date) pairs and distinct validity ranges. Both are bounded per key by the number of
    calendar dates, so hot keys add no work to it.
    """
    lookup_keys = probes.select(F.col(key).alias("_asked"), date_col).distinct()
    ranges = latest_per_key(history, [key, "valid_from", "valid_to"], [tie_break])
    in_range = F.col(date_col).between(
        F.col("valid_from"), F.coalesce("valid_to", date_col)
    )
    candidates = lookup_keys.join(
        ranges, (F.col("_asked") == F.col(key)) & in_range
    ).drop("_asked")
    matched_periods = latest_per_key(
        candidates, [key, date_col], ["valid_from", tie_break]
    )
    return salted_join(probes, matched_periods, [key, date_col], spread_by=probe_id_col)
