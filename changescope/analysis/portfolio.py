"""Licence changes, ownership transfers and per-owner rollups of watched repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import month_start, utc_date
from changescope.functions.materiality import is_material
from changescope.functions.text import ascii_lower, owner_of
from changescope.operators.ranking import exact_median
from changescope.operators.timeseries import with_staleness, with_value_changes
from changescope.plans.daily import turning_points, with_activity_signals
from changescope.plans.staging import NEWEST_FIRST, OLDEST_FIRST
from changescope.settings import DEFAULTS, Settings
from changescope.vocabulary import DATE_COL, REPO_ID_COL


def license_moves(metadata_changes: DataFrame) -> DataFrame:
    """Count licence transitions per category. ``undone`` counts those reverted by the repository's next one."""
    transitions = (
        metadata_changes.filter("change_type = 'license_changed'")
        .selectExpr(
            REPO_ID_COL,
            "category",
            "detected_at",
            "before_value AS from_license",
            "after_value AS to_license",
        )
        .selectExpr(
            "*",
            f"lead(struct(to_license)) OVER (PARTITION BY {REPO_ID_COL} ORDER BY detected_at) AS next_move",
        )
    )
    return transitions.groupBy("category", "from_license", "to_license").agg(
        F.expr("count(*) AS moves"),
        F.expr(f"count(DISTINCT {REPO_ID_COL}) AS repos"),
        F.expr("min(detected_at) AS first_detected_at"),
        F.expr("max(detected_at) AS last_detected_at"),
        F.expr(
            "count_if(next_move IS NOT NULL AND next_move.to_license <=> from_license) AS undone"
        ),
    )


def quiet_after_transfer(
    repo_days: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each ownership transfer, count later push days and find the first stale and archive dates on or after it.

    Dates are collected into per-repository arrays, each bounded by the number of observed days.
    """
    flagged_days = with_value_changes(
        with_activity_signals(repo_days, settings),
        REPO_ID_COL,
        DATE_COL,
        "api_full_name",
        "is_renamed",
    )
    flagged_days = with_value_changes(
        flagged_days, REPO_ID_COL, DATE_COL, "is_archived", "archiving_changed"
    )
    old_owner = owner_of("previous_api_full_name")
    new_owner = owner_of("api_full_name")
    transfer = F.when(
        F.col("is_renamed") & (ascii_lower(old_owner) != ascii_lower(new_owner)),
        F.struct(
            F.col(DATE_COL).alias("transferred_on"),
            old_owner.alias("from_owner"),
            new_owner.alias("to_owner"),
        ),
    )
    return (
        flagged_days.groupBy(REPO_ID_COL)
        .agg(
            F.collect_list(transfer).alias("transfers"),
            F.collect_set(utc_date("repo_pushed_at")).alias("push_days"),
            F.expr(f"collect_list({DATE_COL}) FILTER (WHERE goes_stale) AS stale_days"),
            F.expr(
                f"collect_list({DATE_COL}) FILTER (WHERE archiving_changed AND is_archived) AS archive_days"
            ),
        )
        .selectExpr("*", "inline(transfers)")
        .selectExpr(
            REPO_ID_COL,
            "transferred_on",
            "from_owner",
            "to_owner",
            "bigint(size(filter(push_days, day -> day > transferred_on))) AS push_days_after",
            "array_min(filter(stale_days, day -> day >= transferred_on)) AS went_stale_on",
            "array_min(filter(archive_days, day -> day >= transferred_on)) AS archived_on",
        )
        .selectExpr(
            "*", "coalesce(went_stale_on, archived_on) IS NOT NULL AS went_quiet"
        )
    )


def preexisting_conditions(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return conditions that were already true at a repository's first observation and so produced no event."""
    conditions = {
        "archived": "is_archived",
        "moved": "api_full_name != repo_full_name",
        "stale": "is_stale",
    }
    flags = ", ".join(
        f"({condition}) IS TRUE AS {name}" for name, condition in conditions.items()
    )
    stack_args = ", ".join(
        f"'{name}', first_day.{name}, last_day.{name}" for name in conditions
    )
    return (
        with_staleness(
            staged, DATE_COL, "repo_pushed_at", settings.stale_after_days, "idle_days"
        )
        .filter(f"{REPO_ID_COL} IS NOT NULL")
        .groupBy(REPO_ID_COL)
        .agg(
            F.expr(
                f"min_by(struct(repo_full_name, {DATE_COL}, {flags}), {OLDEST_FIRST}) AS first_day"
            ),
            F.expr(f"min_by(struct(stars, {flags}), {NEWEST_FIRST}) AS last_day"),
        )
        .selectExpr(
            "*",
            f"stack({len(conditions)}, {stack_args}) AS (condition_name, held, still_holds)",
        )
        .filter("held")
        .selectExpr(
            REPO_ID_COL,
            "condition_name",
            "first_day.repo_full_name",
            f"first_day.{DATE_COL} AS first_observed_date",
            "still_holds",
            "last_day.stars AS latest_stars",
        )
    )


def owner_rollup(daily_facts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute repository counts, star growth, event counts and the top repository per owner and month.

    The log can be heavily skewed by owner, so every measure is pre-aggregated per repository or per value.
    """
    group_cols = ["repo_owner", "month_start"]
    repo_days = daily_facts.withColumns(
        {"repo_owner": owner_of("repo_full_name"), "month_start": month_start(DATE_COL)}
    )
    growth = (
        repo_days.groupBy(*group_cols, REPO_ID_COL)
        .agg(
            F.expr("count(*) AS days"), F.expr("nvl(sum(stars_delta_day), 0) AS gained")
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS repos"),
            F.expr("sum(days) AS observations"),
            F.expr("sum(gained) AS stars_gained"),
            F.expr(f"min_by({REPO_ID_COL}, (-gained, {REPO_ID_COL})) AS top_repo_id"),
        )
    )
    event_counts = (
        turning_points(repo_days)
        .join(
            events.selectExpr(REPO_ID_COL, f"detected_at AS {DATE_COL}", "materiality"),
            [REPO_ID_COL, DATE_COL],
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS change_events"),
            F.count_if(is_material("materiality")).alias("material_events"),
        )
    )
    return (
        growth.join(
            exact_median(repo_days, group_cols, "stars_delta_day", "median_daily_gain"),
            group_cols,
            "left",
        )
        .join(event_counts, group_cols, "left")
        .fillna(0, ["change_events", "material_events"])
        .selectExpr("* EXCEPT (top_repo_id)", "top_repo_id")
    )
