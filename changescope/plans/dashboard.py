"""Dashboard card queries over the marts. ``display_position`` defines the row order within a card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changescope.functions.materiality import is_material
from changescope.operators.ranking import number_rows
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL

DISPLAY_POSITION_COL = "display_position"


def _filter_latest_period(df: DataFrame, period_col: str) -> DataFrame:
    return df.filter(F.col(period_col) == df.agg(F.max(period_col)).scalar())


def headline(dimension: DataFrame, events: DataFrame) -> DataFrame:
    """Return six KPIs: repositories, days of history, events, material events, and stale and archived repositories."""
    event_counts = events.agg(
        F.struct(
            F.expr("count(*) AS change_events"),
            F.count_if(is_material("materiality")).alias("material_events"),
        )
    )
    return (
        dimension.selectExpr(
            "count(*) AS repos_watched",
            "max(days_tracked) AS days_of_history",
            "count_if(is_stale) AS stale_repos",
            "count_if(is_archived) AS archived_repos",
        )
        .withColumn("changes", event_counts.scalar())
        .select(
            "repos_watched",
            "days_of_history",
            "changes.*",
            "stale_repos",
            "archived_repos",
        )
    )


def pulse_series(pulse: DataFrame) -> DataFrame:
    """Return material events and stars gained by week and category for the two trend charts."""
    series = pulse.select("pulse_week", "category", "material_events", "stars_gained")
    return number_rows(
        series, ["pulse_week", F.asc_nulls_last("category")], DISPLAY_POSITION_COL
    )


def latest_pulse(pulse: DataFrame) -> DataFrame:
    """Return each category's metrics for the latest week, ranked by material events and then stars gained."""
    columns = [
        "pulse_week",
        "category",
        "repos_observed",
        "stars_gained",
        "releases",
        "breaking_releases",
        "repos_went_stale",
        "repos_archived",
        "repos_stale",
        "avg_days_since_push",
        "material_events",
        "missing_observations",
    ]
    order_by = [
        F.desc("material_events"),
        F.desc("stars_gained"),
        F.asc_nulls_last("category"),
    ]
    return number_rows(
        _filter_latest_period(pulse, "pulse_week").select(*columns),
        order_by,
        DISPLAY_POSITION_COL,
    ).select(DISPLAY_POSITION_COL, *columns)


def collection_health(pulse: DataFrame) -> DataFrame:
    """Sum missing observations and affected repositories per week."""
    return pulse.groupBy("pulse_week").agg(
        F.expr("sum(missing_observations) AS missing_observations"),
        F.expr("sum(repos_with_gaps) AS repos_with_gaps"),
    )


def change_feed(events: DataFrame) -> DataFrame:
    """Return all change events with their evidence, ranked by detection date and then materiality, descending."""
    columns = [
        "detected_at",
        REPO_ID_COL,
        "repo_full_name",
        "category",
        "change_type",
        "materiality",
        "materiality_score",
        "before_value",
        "after_value",
        "evidence",
    ]
    order_by = [
        F.desc("detected_at"),
        F.desc("materiality_score"),
        "repo_full_name",
        "change_type",
        REPO_ID_COL,
    ]
    return number_rows(events.select(*columns), order_by, DISPLAY_POSITION_COL).select(
        DISPLAY_POSITION_COL, *columns
    )


def change_mix(events: DataFrame) -> DataFrame:
    """Count events by change type and materiality level, ranked by descending count."""
    # The unpartitioned window is safe: 17 change types at 4 levels give at most 68 rows.
    window = Window.orderBy(F.desc("event_count"), "change_type", "materiality")
    event_counts = events.groupBy("change_type", "materiality").agg(
        F.expr("count(*) AS event_count")
    )
    return event_counts.withColumn(
        DISPLAY_POSITION_COL, F.row_number().over(window).cast("bigint")
    )


def top_gainers(timeline: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` repositories by stars gained in the latest month."""
    # Sorting by month first finds the latest month and its top rows in one pass; the window processes only k rows.
    order_by = [
        F.desc("timeline_month"),
        F.desc("stars_gained_in_month"),
        "repo_full_name",
        REPO_ID_COL,
    ]
    window = Window.orderBy(*order_by)
    return (
        timeline.orderBy(*order_by)
        .limit(k)
        .withColumns(
            {
                DISPLAY_POSITION_COL: F.row_number().over(window).cast("bigint"),
                "newest": F.first("timeline_month").over(window),
            }
        )
        .filter("timeline_month = newest")
        .select(
            DISPLAY_POSITION_COL,
            REPO_ID_COL,
            "repo_full_name",
            "timeline_month",
            "stars_gained_in_month",
        )
    )


def timeline_feed(timeline: DataFrame) -> DataFrame:
    """Return all monthly repository rows, ranked by month, material events and stars gained, descending."""
    columns = [
        "timeline_month",
        REPO_ID_COL,
        *LABEL_COLUMNS,
        "days_observed",
        "missing_observation_days",
        "stars_at_month_end",
        "stars_gained_in_month",
        "releases",
        "change_events",
        "material_events",
        "is_stale_at_month_end",
        "change_types",
    ]
    order_by = [
        *map(F.desc, ["timeline_month", "material_events", "stars_gained_in_month"]),
        "repo_full_name",
        REPO_ID_COL,
    ]
    return number_rows(
        timeline.select(*columns), order_by, DISPLAY_POSITION_COL
    ).select(DISPLAY_POSITION_COL, *columns)


def log_summary(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a one-row load completeness summary: observations, distinct repository names, date range and runs."""
    return log.selectExpr(
        "count(*) AS observations",
        "count(DISTINCT repo_full_name) AS repos",
        f"min({DATE_COL}) AS first_date",
        f"max({DATE_COL}) AS last_date",
    ).withColumn("collection_runs", runs.agg(F.count("*")).scalar())
