"""Report coverage gaps and their causes, so that missing data is not mistaken for inactivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import (
    date_literal,
    month_start,
    week_start,
    weekday_bit,
)
from changescope.functions.json import fingerprint
from changescope.operators.gaps import get_gap_spans
from changescope.operators.keyed import union_all
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL

# Reasons for a missing day, in priority order. The first matching condition is used.
GAP_REASONS = {
    "collector_did_not_run": "NOT collector_ran_that_day",
    "rate_limit_reached": "run_hit_rate_limit",
    "repo_skipped_or_failed": "run_was_partial",
    "run_died_mid_flight": "run_was_incomplete",
    "unexplained": "true",
}


def outages(daily_df: DataFrame) -> DataFrame:
    """Return each span of consecutive missing days, from daily facts or their change points.

    Missing days have no observations to take labels from, so each span uses the minimum name, category and
    priority across its repository's history.
    """
    labelled_df = daily_df.selectExpr(
        REPO_ID_COL,
        DATE_COL,
        "days_missing",
        *(
            f"min({label}) OVER (PARTITION BY {REPO_ID_COL}) AS {label}"
            for label in LABEL_COLUMNS
        ),
    )
    return get_gap_spans(labelled_df, DATE_COL)


def with_gap_reasons(gaps: DataFrame, staged_runs: DataFrame) -> DataFrame:
    """Add each missing day's collector run status and the ``gap_reason`` derived from it."""
    daily_run_status = staged_runs.groupBy(F.expr("run_date AS missing_date")).agg(
        F.expr("bool_or(is_partial) AS any_partial"),
        F.expr("bool_or(is_incomplete) AS any_incomplete"),
        F.expr("bool_or(rate_limit_hit) AS any_limited"),
        F.expr("count(*) AS run_count"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in GAP_REASONS.items()
    )
    # Safe to broadcast: one row per calendar date, regardless of the number of runs or repositories.
    return (
        gaps.join(F.broadcast(daily_run_status), "missing_date", "left")
        .selectExpr(
            "* EXCEPT (any_partial, any_incomplete, any_limited, run_count)",
            "run_count IS NOT NULL AS collector_ran_that_day",
            "any_partial IS TRUE AS run_was_partial",
            "any_incomplete IS TRUE AS run_was_incomplete",
            "any_limited IS TRUE AS run_hit_rate_limit",
        )
        .withColumns(
            {
                "gap_reason": F.expr(f"CASE {when_clauses} END"),
                "gap_key": fingerprint(REPO_ID_COL, "missing_date"),
            }
        )
    )


def _count_per_week(
    df: DataFrame,
    date_col: str,
    weekday_mask: Column,
    group_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Count repository-days, distinct repositories and distinct dates per week, pre-aggregating by repository."""
    row_count_col, repo_count_col, date_count_col = output_cols
    return (
        df.groupBy(REPO_ID_COL, week_start(date_col).alias("week_start"), *group_cols)
        .agg(F.bit_or(weekday_mask).alias("weekdays"))
        .groupBy("week_start", *group_cols)
        .agg(
            F.expr(f"sum(bit_count(weekdays)) AS {row_count_col}"),
            F.expr(f"count(*) AS {repo_count_col}"),
            F.expr(f"bigint(bit_count(bit_or(weekdays))) AS {date_count_col}"),
        )
    )


def weekly_gaps(gaps: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count missing observations and the affected repositories and dates by ``week_start`` and ``group_cols``."""
    output_cols = ["missing_observations", "repos_with_gaps", "dates_with_gaps"]
    return _count_per_week(
        gaps, "missing_date", weekday_bit("missing_date"), group_cols, output_cols
    )


def week_coverage(daily_df: DataFrame, weekday_mask: Column | None = None) -> DataFrame:
    """Count observed repositories, observations and dates per week. Each repository counts once per date.

    If a row represents several days of its week, ``weekday_mask`` has one bit set for each day.
    """
    weekday_mask = weekday_bit(DATE_COL) if weekday_mask is None else weekday_mask
    counts = _count_per_week(
        daily_df, DATE_COL, weekday_mask, (), ["observations", "repos", "days_observed"]
    )
    return counts.select("week_start", "repos", "observations", "days_observed")


def gap_summary(gaps: DataFrame) -> DataFrame:
    """Summarise coverage gaps at four grains. Unlike the marts, this includes periods with no observations."""

    def count_per_repo(df: DataFrame, *group_cols: str) -> DataFrame:
        counts = df.groupBy(REPO_ID_COL, *group_cols).agg(
            F.expr("count(*) AS missing_observations")
        )
        return counts.selectExpr(
            "*", "1L AS repos_with_gaps", "missing_observations AS dates_with_gaps"
        )

    summaries_by_grain = {
        "week": weekly_gaps(gaps).withColumnRenamed("week_start", "period_start"),
        "week_category": weekly_gaps(gaps, ["category"]).withColumnRenamed(
            "week_start", "period_start"
        ),
        "repo": count_per_repo(gaps),
        "repo_month": count_per_repo(
            gaps.withColumn("period_start", month_start("missing_date")), "period_start"
        ),
    }
    return union_all(
        df.withColumn("grain", F.lit(grain)) for grain, df in summaries_by_grain.items()
    ).select(
        "grain",
        "period_start",
        "category",
        REPO_ID_COL,
        "missing_observations",
        "repos_with_gaps",
        "dates_with_gaps",
    )


def outage_report(
    gaps_with_reasons: DataFrame, events: DataFrame, end_date: date | None
) -> DataFrame:
    """Return each outage with its most frequent reason and the number of changes detected the day after it ended."""
    outage_keys = [REPO_ID_COL, "first_missing", "last_missing"]
    outage_spans = (
        gaps_with_reasons.groupBy(*outage_keys, "gap_reason")
        .agg(F.expr("count(*) AS days"))
        .groupBy(*outage_keys)
        .agg(
            F.expr("sum(days) AS days_missing"),
            F.expr("min_by(gap_reason, (-days, gap_reason)) AS main_reason"),
        )
    )
    event_counts = events.groupBy(
        REPO_ID_COL, F.expr("date_sub(detected_at, 1) AS last_missing")
    ).agg(F.expr("count(*) AS events_on_return"))
    return (
        outage_spans.join(event_counts, [REPO_ID_COL, "last_missing"], "left")
        .withColumn("is_ongoing", F.col("last_missing") == date_literal(end_date))
        .selectExpr(
            *outage_keys,
            "days_missing",
            "main_reason",
            "is_ongoing",
            "nvl(events_on_return, 0) AS events_on_return",
        )
    )
