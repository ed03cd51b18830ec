"""Reporting marts: repository dimension, weekly digest, category pulse and timeline.

Activity is read from the periods built by :mod:`changescope.plans.spells`, which may be single days or merged ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import iso_year, month_start, week_start
from changescope.functions.json import json_object, merge_objects
from changescope.functions.materiality import is_material, level_of
from changescope.functions.numbers import rounded_ratio
from changescope.operators.ranking import number_rows
from changescope.plans.coverage import weekly_gaps
from changescope.sources.schemas import DIGEST, DIMENSION, PULSE, TIMELINE
from changescope.vocabulary import (
    DATE_COL,
    DIGEST_PRECEDENCE,
    LABEL_COLUMNS,
    METADATA_SOURCE,
    RELEASE_SOURCE,
    REPO_ID_COL,
)

PULSE_COUNT_COLUMNS = [
    column for column, data_type in PULSE.types.items() if data_type == "bigint"
]


def _event_count_exprs() -> list[Column]:
    return [
        F.expr("count(*) AS change_events"),
        F.expr(f"count_if(source_model = '{RELEASE_SOURCE}') AS releases"),
        F.count_if(is_material("materiality")).alias("material_events"),
    ]


def event_totals(events: DataFrame) -> DataFrame:
    """Return event counts and the latest event date per repository."""
    return events.groupBy(REPO_ID_COL).agg(
        F.expr("count(*) AS total_change_events"),
        F.count_if(is_material("materiality")).alias("material_change_events"),
        F.expr("max(detected_at) AS last_change_detected_at"),
        F.expr(f"count_if(source_model = '{METADATA_SOURCE}') AS metadata_events"),
        F.expr(f"count_if(source_model = '{RELEASE_SOURCE}') AS release_events"),
    )


def build_repo_dimension(
    history: DataFrame,
    activity_periods: DataFrame,
    event_counts: DataFrame,
    outages: DataFrame,
) -> DataFrame:
    """Build one row per repository with its current state, latest counters, :func:`event_totals` and missing days.

    Two flags capture conditions that emit no event when they predate tracking: a redirected name and an archived
    repository.
    """
    latest_activity = activity_periods.groupBy(REPO_ID_COL).agg(
        F.expr("sum(days_observed) AS days_tracked"),
        F.expr(f"max_by(is_stale, {DATE_COL}) IS TRUE AS is_stale"),
        *(
            F.expr(f"max_by({column}, {DATE_COL}) AS {column}")
            for column in ("stars", "forks", "open_issues", "days_since_push")
        ),
    )
    gap_counts = outages.groupBy(REPO_ID_COL).agg(
        F.expr("sum(days_missing) AS missing_observation_days")
    )
    return (
        history.filter("is_current_state")
        .join(latest_activity, REPO_ID_COL)
        .join(event_counts, REPO_ID_COL, "left")
        .join(gap_counts, REPO_ID_COL, "left")
        .fillna(
            0,
            [
                "total_change_events",
                "material_change_events",
                "missing_observation_days",
            ],
        )
        .selectExpr(
            "*",
            "valid_from AS current_state_since",
            "api_full_name IS DISTINCT FROM repo_full_name AS is_renamed_from_config",
            "is_initial_state AND is_archived AS was_archived_before_tracking",
        )
        .selectExpr(*DIMENSION.columns)
    )


def aggregate_weekly_events(events: DataFrame, min_score: int) -> DataFrame:
    """Drop events below ``min_score``, then aggregate by week, repository and change type.

    Each row holds the first before-value, the last after-value and the ordered list of after-values. A group has at
    most one event per day, so the list has at most seven entries.
    """
    weekly_events = (
        events.filter(F.col("materiality_score") >= min_score)
        .groupBy("detected_week", REPO_ID_COL, "change_type")
        .agg(
            *(F.expr(f"min({label}) AS {label}") for label in LABEL_COLUMNS),
            F.expr("count(*) AS event_count"),
            F.expr("max(detected_at) AS detected_at"),
            F.expr("max(materiality_score) AS materiality_score"),
            level_of(F.max("materiality_score")).alias("materiality"),
            F.expr("min_by(before_value, detected_at) AS before_value"),
            F.expr("max_by(after_value, detected_at) AS after_value"),
            F.expr(
                "listagg(after_value, ' -> ') WITHIN GROUP (ORDER BY detected_at) AS all_after_values"
            ),
            F.expr("max_by(evidence, detected_at) AS evidence"),
        )
    )
    change_summary = json_object(
        "event_count",
        first_before="before_value",
        last_after="after_value",
        all_after_values="all_after_values",
    )
    return weekly_events.withColumn(
        "evidence", merge_objects("evidence", change_summary)
    )


def with_iso_week(df: DataFrame) -> DataFrame:
    """Add the ISO year and week of ``detected_week``."""
    return df.withColumns(
        {
            "detected_iso_year": iso_year("detected_week"),
            "detected_iso_week": F.weekofyear("detected_week"),
        }
    )


def weekly_digest(weekly_events: DataFrame, gaps: DataFrame) -> DataFrame:
    """Rank each week's aggregated events, most important first, and join the week's coverage gap counts.

    The row count per week grows with the number of repositories, so the ranking is distributed.
    """
    precedence = F.nullif(
        F.array_position(F.lit(list(DIGEST_PRECEDENCE)), F.col("change_type")), F.lit(0)
    )
    order_by = [
        F.desc("materiality_score"),
        precedence.asc_nulls_last(),
        F.desc("detected_at"),
        "repo_full_name",
        "change_type",
        REPO_ID_COL,
    ]
    gap_columns = [
        "week_missing_observations",
        "week_repos_with_gaps",
        "week_dates_with_gaps",
    ]
    # Small enough to broadcast: one row per calendar week.
    gap_counts = F.broadcast(weekly_gaps(gaps).toDF("detected_week", *gap_columns))
    ranked = number_rows(
        weekly_events.drop("all_after_values"),
        order_by,
        "digest_rank",
        within=["detected_week"],
    )
    digest = (
        with_iso_week(ranked)
        .join(gap_counts, "detected_week", "left")
        .fillna(0, gap_columns)
    )
    return digest.selectExpr(*DIGEST.columns)


def build_pulse_grid(activity_periods: DataFrame) -> DataFrame:
    """Return every combination of observed week and current repository category."""
    return build_week_category_grid(
        activity_periods.groupBy(REPO_ID_COL).agg(
            F.expr(f"max_by(category, {DATE_COL}) AS category")
        ),
        activity_periods,
    )


def build_week_category_grid(repos: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the Cartesian product of the distinct categories in ``repos`` and the weeks in ``dates``."""
    # The collected set stays small: one entry per calendar week.
    categories = repos.select("category").distinct()
    weeks = dates.agg(F.collect_set(week_start(DATE_COL))).scalar()
    return categories.withColumn("weeks", weeks).selectExpr(
        "explode(weeks) AS pulse_week", "category"
    )


def with_pulse_gaps(grid: DataFrame, gaps: DataFrame) -> DataFrame:
    """Add counts of missing observations and affected repositories for each week and category in the grid."""
    gap_counts = (
        weekly_gaps(gaps, ["category"])
        .withColumnRenamed("week_start", "pulse_week")
        .drop("dates_with_gaps")
    )
    return grid.join(gap_counts, ["pulse_week", "category"], "left").fillna(
        0, ["missing_observations", "repos_with_gaps"]
    )


def build_category_pulse(
    activity_periods: DataFrame,
    events: DataFrame,
    gaps: DataFrame,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Aggregate activity, events and gaps by week and category. Counts are zero-filled so inactive weeks still appear."""
    join_keys = ["pulse_week", "category"]
    weekly_activity = (
        activity_periods.groupBy(
            REPO_ID_COL, week_start(DATE_COL).alias("pulse_week"), "category"
        )
        .agg(
            F.expr("sum(stars_gained) AS gained"),
            F.expr("bool_or(was_stale) AS was_stale"),
            F.expr("sum(idle_days) AS idle_days"),
            F.expr("sum(idle_known) AS idle_known"),
        )
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS repos_observed"),
            F.expr("sum(gained) AS stars_gained"),
            F.expr("count_if(was_stale) AS repos_stale"),
            rounded_ratio("sum(idle_days)", "sum(idle_known)", 1).alias(
                "avg_days_since_push"
            ),
        )
    )
    event_counts = events.groupBy(
        F.expr("detected_week AS pulse_week"), "category"
    ).agg(
        *_event_count_exprs(),
        F.expr("count_if(change_type = 'breaking_release') AS breaking_releases"),
        F.expr("count_if(change_type = 'went_stale') AS repos_went_stale"),
        F.expr("count_if(change_type = 'archived') AS repos_archived"),
    )
    return (
        with_pulse_gaps(
            build_pulse_grid(activity_periods) if grid is None else grid, gaps
        )
        .join(weekly_activity, join_keys, "left")
        .join(event_counts, join_keys, "left")
        .fillna(0, PULSE_COUNT_COLUMNS)
        .selectExpr(*PULSE.columns)
    )


def monthly_activity(activity_periods: DataFrame) -> DataFrame:
    """Return star growth and the last observed values for each repository and observed month."""
    month_end_columns = ("stars", "forks", "open_issues", "days_since_push", "is_stale")
    return activity_periods.groupBy(
        REPO_ID_COL, month_start(DATE_COL).alias("timeline_month")
    ).agg(
        F.expr(f"max({DATE_COL}) AS last_observed_in_month"),
        F.expr("sum(days_observed) AS days_observed"),
        F.expr("nvl(sum(stars_gained), 0) AS stars_gained_in_month"),
        *(F.expr(f"max_by({label}, {DATE_COL}) AS {label}") for label in LABEL_COLUMNS),
        *(
            F.expr(f"max_by({column}, {DATE_COL}) AS {column}_at_month_end")
            for column in month_end_columns
        ),
    )


def build_repo_timeline(
    activity_periods: DataFrame, events: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Build one row per repository and month with month-end counters, growth, event counts and missing days."""
    join_keys = [REPO_ID_COL, "timeline_month"]
    event_counts = events.groupBy(
        REPO_ID_COL, F.expr("detected_month AS timeline_month")
    ).agg(
        *_event_count_exprs(),
        F.expr("array_join(sort_array(collect_set(change_type)), ',') AS change_types"),
    )
    gap_counts = gaps.groupBy(
        REPO_ID_COL, month_start("missing_date").alias("timeline_month")
    ).agg(F.expr("count(*) AS missing_observation_days"))
    return (
        monthly_activity(activity_periods)
        .join(event_counts, join_keys, "left")
        .join(gap_counts, join_keys, "left")
        .fillna(
            0,
            [
                "change_events",
                "releases",
                "material_events",
                "missing_observation_days",
            ],
        )
        .selectExpr(*TIMELINE.columns)
    )
