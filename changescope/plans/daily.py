"""Compute all order-dependent daily metrics in a single pass over each repository's observations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.json import fingerprint
from changescope.functions.text import name_of, owner_of
from changescope.operators import timeseries
from changescope.operators.gaps import with_following_gap
from changescope.operators.history import (
    HistorySpec,
    collapse_states,
    with_state_changes,
    with_state_sequence,
)
from changescope.operators.keyed import union_all
from changescope.settings import DEFAULTS, Settings
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL, STATE_COLUMNS

REPO_HISTORY = HistorySpec(
    REPO_ID_COL,
    DATE_COL,
    tracked=["state"],
    summaries={
        "repo_full_name": "min",
        "repo_owner": "min",
        "repo_name": "min",
        "repo_created_at": "min",
        "repo_pushed_at": "max",
    },
)


def with_activity_signals(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add star growth, the spike and stale flags, and their rising edges ``starts_spike`` and ``goes_stale``."""
    lookbacks = {"recent": settings.recent_days, "baseline": settings.baseline_days}
    has_baseline = F.expr(f"days_of_history >= {settings.baseline_days}")
    df = timeseries.with_growth(
        timeseries.with_deltas(observations, REPO_ID_COL, DATE_COL, "stars"),
        REPO_ID_COL,
        DATE_COL,
        "stars",
        lookbacks,
    )
    df = timeseries.with_staleness(
        df, DATE_COL, "repo_pushed_at", settings.stale_after_days, "days_since_push"
    )
    df = df.withColumn(
        "is_star_spike",
        has_baseline & timeseries.is_spike(*lookbacks, settings.spike_multiple),
    )
    return timeseries.with_rising_edges(
        df,
        REPO_ID_COL,
        DATE_COL,
        {"starts_spike": "is_star_spike", "goes_stale": "is_stale"},
    )


def with_new_releases(observations: DataFrame) -> DataFrame:
    """Flag the days whose latest release tag differs from the previous observation's."""
    return timeseries.with_value_changes(
        observations, REPO_ID_COL, DATE_COL, "latest_release_tag", "is_new_release"
    )


def build_daily_facts(
    observations: DataFrame, end_date: date | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one row per repository and day with its state sequence, signals, change flags and following gap.

    This takes a single shuffle and sort. To keep rows narrow, payloads and release notes are excluded and ``state``
    is populated only on the first day of each state period.
    """
    df = with_following_gap(
        with_new_releases(observations), REPO_ID_COL, DATE_COL, end_date
    )
    df = timeseries.with_value_changes(
        df, REPO_ID_COL, DATE_COL, "repo_full_name", "is_new_name"
    )
    df = with_state_sequence(
        with_activity_signals(with_state_changes(df, REPO_HISTORY), settings),
        REPO_HISTORY,
    )
    return df.selectExpr(
        "* EXCEPT (state, latest_release_tag, previous_latest_release_tag, previous_repo_full_name, is_new_name)",
        "if(opens_state, state, NULL) AS state",
        "if(is_new_release, previous_latest_release_tag, NULL) AS previous_latest_release_tag",
        "opens_state OR is_new_name AS is_revised",
    )


def turning_points(daily_facts: DataFrame) -> DataFrame:
    """Filter daily facts to the rows needed to derive events and gaps. Most days have no change and are dropped."""
    return daily_facts.filter(
        "is_revised OR is_new_release OR goes_stale OR starts_spike OR days_missing > 0"
    )


def with_star_rates(daily_facts: DataFrame) -> DataFrame:
    """Add the recent and baseline star growth per day."""
    return daily_facts.withColumns(
        {
            f"stars_per_day_{lookback}": timeseries.velocity(lookback)
            for lookback in ("recent", "baseline")
        }
    )


def activity_signals(
    daily_facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily activity signals for reporting.

    Insufficient history yields a null rate and a caveat rather than zero, so new repositories do not appear inactive.
    """
    recent_days = settings.recent_days
    baseline_days = settings.baseline_days
    return with_star_rates(daily_facts).selectExpr(
        REPO_ID_COL,
        DATE_COL,
        *LABEL_COLUMNS,
        "stars",
        "forks",
        "open_issues",
        "stars_delta_day",
        "days_of_history",
        "stars_per_day_recent",
        "stars_per_day_baseline",
        f"days_of_history >= {recent_days} AS has_velocity_history",
        f"days_of_history >= {baseline_days} AS has_baseline_history",
        "is_star_spike",
        "days_since_push",
        "is_stale",
        f"""CASE WHEN days_of_history < {recent_days} THEN 'insufficient history: ' || days_of_history || ' of {recent_days} days'
                 WHEN days_of_history < {baseline_days} THEN 'no baseline: ' || days_of_history || ' of {baseline_days} days'
            END AS velocity_caveat""",
    )


def build_repo_history(
    sequenced: DataFrame, previous_history: DataFrame | None = None
) -> DataFrame:
    """Build each repository's state validity periods (SCD Type 2) from daily rows with a ``state_sequence``.

    If given, ``previous_history`` covers the preceding days and is extended with the new rows.
    """
    with_names = sequenced.withColumns(
        {
            "repo_owner": owner_of("repo_full_name"),
            "repo_name": name_of("repo_full_name"),
        }
    )
    if previous_history is None:
        periods = collapse_states(with_names, REPO_HISTORY)
    else:
        period_columns = {
            "last_observed_date": F.col(DATE_COL),
            "days_observed_in_state": F.lit(1),
        }
        existing = previous_history.withColumns(
            {DATE_COL: F.col("valid_from"), "state": F.struct(*STATE_COLUMNS)}
        )
        periods = collapse_states(
            union_all([with_names.withColumns(period_columns), existing]),
            REPO_HISTORY,
            *period_columns,
        )
    return periods.selectExpr("* EXCEPT (state)", "state.*").withColumns(
        {
            "api_repo_owner": owner_of("api_full_name"),
            "state_hash": fingerprint(*STATE_COLUMNS),
            "repo_state_key": fingerprint(REPO_ID_COL, "state_sequence"),
        }
    )


def get_period_start_days(daily_facts: DataFrame) -> DataFrame:
    """Return each state period's first day with the period's repository name. :func:`turning_points` is sufficient input."""
    return (
        daily_facts.filter("is_revised")
        .repartition(REPO_ID_COL)
        .withColumn(
            "repo_full_name",
            F.expr(
                f"min(repo_full_name) OVER (PARTITION BY {REPO_ID_COL}, state_sequence)"
            ),
        )
        .filter("opens_state")
        .selectExpr(
            REPO_ID_COL,
            "state_sequence",
            f"{DATE_COL} AS valid_from",
            "repo_full_name",
            "days_since_push",
            "state.*",
        )
    )
