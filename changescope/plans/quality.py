"""Data quality checks for each warehouse layer, and reconciliation of the observation and run logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.checks import (
    Check,
    QueryCheck,
    RowCheck,
    Tables,
    accepted_values,
    check_freshness,
    foreign_key,
    not_null,
    row_invariant,
    unique,
    unique_combination,
)
from changescope.operators.keyed import union_all
from changescope.plans.coverage import GAP_REASONS
from changescope.plans.events import EVENT_KEY
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources
from changescope.sources.schemas import (
    DIGEST,
    DIMENSION,
    FACT,
    HISTORY,
    MARTS,
    OBSERVATIONS,
    PULSE,
    RULES,
    RUNS,
    TIMELINE,
)
from changescope.vocabulary import (
    ACTIVITY_SOURCE,
    BASE_MATERIALITY,
    CATEGORIES,
    DATE_COL,
    MATERIALITY_LEVELS,
    MARKER_KINDS,
    METADATA_SOURCE,
    PRIORITIES,
    RELEASE_SOURCE,
    REPO_ID_COL,
)

_VALUES_DIFFER = "before_value IS DISTINCT FROM after_value"

SOURCE_CHECKS = (
    not_null(
        "observation_required", "staged", "observation_id", "repo_full_name", DATE_COL
    ),
    unique("observation_id_unique", "staged", "observation_id", along="observation_id"),
    unique("name_day_unique", "staged", "repo_full_name", DATE_COL, along=DATE_COL),
    not_null("repo_id_required", "staged", REPO_ID_COL),
    unique("repo_id_day_unique", "staged", REPO_ID_COL, DATE_COL, along=DATE_COL),
    accepted_values("category_accepted", "staged", "category", CATEGORIES),
    accepted_values("priority_accepted", "staged", "priority", PRIORITIES),
    not_null("run_required", "runs", "run_id", "started_at", "repos_succeeded"),
    unique("run_id_unique", "runs", "run_id"),
)

MODEL_CHECKS = (
    unique_combination("history_grain", "history", REPO_ID_COL, "state_sequence"),
    not_null("history_archived_required", "history", "is_archived"),
    row_invariant("history_validity", "history", "valid_to >= valid_from"),
    row_invariant("metadata_values_differ", "metadata_changes", _VALUES_DIFFER),
    row_invariant("release_values_differ", "releases", _VALUES_DIFFER),
    RowCheck(
        "release_names_rules",
        "releases",
        "change_type = 'breaking_release' AND matched_marker_ids IS NULL",
    ),
    unique_combination(
        "signals_grain", "signals", REPO_ID_COL, DATE_COL, along=DATE_COL
    ),
    # After a long gap the recent rate is null, and so is the flag. This is expected, so only warn.
    not_null("signals_spike_required", "signals", "is_star_spike", severity="warn"),
    row_invariant(
        "signals_spike_has_history",
        "signals",
        "NOT is_star_spike OR (has_velocity_history AND has_baseline_history)",
    ),
    RowCheck(
        "signals_rate_has_history",
        "signals",
        "stars_per_day_recent IS NOT NULL AND NOT has_velocity_history",
    ),
    unique_combination("gaps_grain", "gaps", REPO_ID_COL, "missing_date"),
    RowCheck(
        "events_score_range",
        FACT.name,
        f"(materiality_score BETWEEN 1 AND {len(MATERIALITY_LEVELS)}) IS NOT TRUE",
    ),
)

# Not-null, key and accepted-value checks for all derived tables and the rule table. These mainly validate code and
# configuration rather than data, so they run after a change to either instead of on every build.
STRUCTURE_CHECKS = (
    not_null("rule_required", "rule_table", *RULES.columns),
    unique("rule_id_unique", "rule_table", "marker_id"),
    accepted_values("rule_kind_accepted", "rule_table", "marker_kind", MARKER_KINDS),
    not_null("run_flags_required", "runs", "run_date", "is_partial", "is_incomplete"),
    not_null("history_required", "history", "repo_state_key", *HISTORY.required),
    unique("history_key_unique", "history", "repo_state_key"),
    not_null(
        "metadata_required",
        "metadata_changes",
        *EVENT_KEY,
        "changed_attribute",
        "base_materiality",
        "evidence",
    ),
    not_null(
        "release_required",
        "releases",
        *EVENT_KEY,
        "after_value",
        "is_calver_tag",
        "tag_prefix",
        "evidence",
    ),
    not_null(
        "signals_required",
        "signals",
        REPO_ID_COL,
        DATE_COL,
        "days_of_history",
        "has_velocity_history",
        "has_baseline_history",
    ),
    not_null(
        "gaps_required",
        "explained_gaps",
        REPO_ID_COL,
        "missing_date",
        "collector_ran_that_day",
        "gap_reason",
    ),
    unique("gaps_key_unique", "explained_gaps", "gap_key"),
    accepted_values(
        "gaps_reason_accepted", "explained_gaps", "gap_reason", GAP_REASONS
    ),
    accepted_values("fact_type_accepted", FACT.name, "change_type", BASE_MATERIALITY),
    accepted_values(
        "fact_source_accepted",
        FACT.name,
        "source_model",
        [METADATA_SOURCE, RELEASE_SOURCE, ACTIVITY_SOURCE],
    ),
    accepted_values(
        "fact_base_level_accepted", FACT.name, "base_materiality", MATERIALITY_LEVELS
    ),
    accepted_values(
        "fact_level_accepted", FACT.name, "materiality", MATERIALITY_LEVELS
    ),
    accepted_values(
        "digest_level_accepted", DIGEST.name, "materiality", MATERIALITY_LEVELS
    ),
    row_invariant("dim_days_tracked_positive", DIMENSION.name, "days_tracked > 0"),
    *(not_null(f"{mart.name}_required", mart.name, *mart.required) for mart in MARTS),
)


def archived_major_conflicts(digest_df: DataFrame) -> DataFrame:
    """Find repositories reported as both archived and having a major release in one week, which is rarely correct."""

    def max_for_type_expr(change_type: str, column: str, alias: str) -> str:
        return f"max({column}) FILTER (WHERE change_type = '{change_type}') AS {alias}"

    return (
        digest_df.filter("change_type IN ('archived', 'major_release')")
        .groupBy("detected_week", REPO_ID_COL)
        .agg(
            F.expr(max_for_type_expr("archived", "repo_full_name", "repo_full_name")),
            F.expr(max_for_type_expr("archived", "detected_at", "archived_on")),
            F.expr(max_for_type_expr("major_release", "detected_at", "released_on")),
            F.expr(max_for_type_expr("major_release", "after_value", "release_tag")),
        )
        .filter("archived_on IS NOT NULL AND released_on IS NOT NULL")
    )


def find_events_before_first_observation(
    events_df: DataFrame, days_df: DataFrame
) -> DataFrame:
    """Return events dated before their repository was first observed."""
    first_seen_df = days_df.groupBy(REPO_ID_COL).agg(
        F.min(DATE_COL).alias("first_observed_date")
    )
    return events_df.join(first_seen_df, REPO_ID_COL).filter(
        "detected_at < first_observed_date"
    )


def mart_checks(settings: Settings = DEFAULTS) -> tuple[Check, ...]:
    """Return the checks the five marts must pass before they are published."""

    def find_early_events(tables: Tables) -> DataFrame:
        return find_events_before_first_observation(
            tables[FACT.name],
            tables["history"].withColumnRenamed("valid_from", DATE_COL),
        )

    return (
        unique_combination("dim_id_unique", DIMENSION.name, REPO_ID_COL),
        unique_combination("dim_name_unique", DIMENSION.name, "repo_full_name"),
        not_null("dim_required", DIMENSION.name, "category", "is_archived"),
        accepted_values(
            "dim_category_accepted", DIMENSION.name, "category", CATEGORIES
        ),
        unique_combination("fact_key_unique", FACT.name, "change_key"),
        foreign_key("fact_repo_exists", FACT.name, DIMENSION.name, REPO_ID_COL),
        RowCheck(
            "fact_has_evidence", FACT.name, "evidence IS NULL OR length(evidence) < 3"
        ),
        QueryCheck("fact_not_early", FACT.name, find_early_events),
        unique_combination(
            "digest_grain", DIGEST.name, "detected_week", REPO_ID_COL, "change_type"
        ),
        row_invariant(
            "digest_threshold",
            DIGEST.name,
            f"materiality_score >= {settings.min_score}",
        ),
        QueryCheck(
            "digest_archived_major",
            DIGEST.name,
            lambda tables: archived_major_conflicts(tables[DIGEST.name]),
        ),
        unique_combination("pulse_grain", PULSE.name, "pulse_week", "category"),
        row_invariant(
            "pulse_breaking_within_releases",
            PULSE.name,
            "breaking_releases <= releases",
        ),
        unique_combination(
            "timeline_grain", TIMELINE.name, REPO_ID_COL, "timeline_month"
        ),
        row_invariant(
            "timeline_material_within_events",
            TIMELINE.name,
            "material_events <= change_events",
        ),
    )


def source_freshness(
    sources: Sources, check_times: Sequence[datetime], settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the freshness of the latest observation and the latest run as of each given time."""
    timestamp_columns = {OBSERVATIONS: "observed_at", RUNS: "started_at"}
    return union_all(
        check_freshness(
            sources.table(schema),
            column,
            check_times,
            settings.warn_after_hours,
            settings.error_after_hours,
        ).select(F.lit(schema.name).alias("source_name"), "*")
        for schema, column in timestamp_columns.items()
    )


def reconcile_runs(observations_df: DataFrame, staged_runs_df: DataFrame) -> DataFrame:
    """Reconcile the counts reported by collector runs with the observation row count for each calendar date.

    Runs on the same day may overwrite each other's rows, so any count between the largest reported count and the sum
    of reported counts is consistent.
    """
    actual_counts_df = observations_df.groupBy(
        F.expr(f"{DATE_COL} AS calendar_date")
    ).agg(F.expr("count(*) AS observations"))
    reported_counts_df = staged_runs_df.groupBy(
        F.expr("run_date AS calendar_date")
    ).agg(
        F.expr("count(*) AS run_count"),
        F.expr("sum(repos_succeeded) AS claimed_total"),
        F.expr("bigint(max(repos_succeeded)) AS claimed_max"),
    )
    counts_df = actual_counts_df.join(reported_counts_df, "calendar_date", "full")
    date_spine_df = (
        counts_df.selectExpr(
            "unix_date(min(calendar_date)) AS first_day",
            "unix_date(max(calendar_date)) AS last_day",
        )
        .selectExpr("explode(sequence(first_day, last_day)) AS day")
        .selectExpr("date_from_unix_date(day) AS calendar_date")
    )
    return (
        date_spine_df.join(counts_df, "calendar_date", "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN run_count = 0 AND observations = 0 THEN 'no_run'
                    WHEN observations < claimed_max THEN 'rows_missing'
                    WHEN observations > claimed_total THEN 'rows_unclaimed'
                    ELSE 'consistent' END AS status""",
        )
    )
