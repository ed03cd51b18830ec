"""Change detectors and the scored fact table that combines their output. Every event includes supporting evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import iso_year, month_start, week_start
from changescope.functions.json import fingerprint, json_object
from changescope.functions.materiality import (
    base_level,
    clamp_score,
    level_of,
    score_of,
)
from changescope.functions.numbers import rounded_ratio
from changescope.operators.history import FlagChangeTypes, attribute_changes
from changescope.operators.keyed import union_all
from changescope.plans.daily import get_period_start_days, with_star_rates
from changescope.settings import DEFAULTS, Settings
from changescope.sources.schemas import FACT
from changescope.vocabulary import (
    ACTIVITY_SOURCE,
    BASE_MATERIALITY,
    DATE_COL,
    LABEL_COLUMNS,
    METADATA_SOURCE,
    RELEASE_SOURCE,
    REPO_ID_COL,
)

EVENT_KEY = [REPO_ID_COL, "detected_at", "change_type"]

# Change type emitted for each reported attribute. Other state attributes start a new period but emit no event.
ATTRIBUTE_CHANGE_TYPES = {
    "api_full_name": "renamed_or_transferred",
    "license_spdx": "license_changed",
    "is_archived": FlagChangeTypes(on="archived", off="unarchived"),
    "default_branch": "default_branch_changed",
    "description": "description_changed",
    "homepage": "homepage_changed",
    "topics": "topics_changed",
    "category": "tracking_category_changed",
    "priority": "tracking_priority_changed",
}

_COMMON_EVENT_COLUMNS = (
    *EVENT_KEY,
    *LABEL_COLUMNS,
    "base_materiality",
    "before_value",
    "after_value",
    "evidence",
    "days_since_push",
)


def metadata_changes(history: DataFrame) -> DataFrame:
    """Emit one event per reported attribute that changes between state periods, using the new period's date and labels."""
    return (
        attribute_changes(history, REPO_ID_COL, ATTRIBUTE_CHANGE_TYPES)
        .withColumnRenamed("valid_from", "detected_at")
        .withColumns(
            {
                "base_materiality": base_level("change_type"),
                "evidence": json_object(
                    attribute="changed_attribute",
                    before="before_value",
                    after="after_value",
                    detected_at="detected_at",
                ),
            }
        )
    )


def _build_events_from_flag(
    daily_facts: DataFrame, flag_col: str, change_type: str
) -> DataFrame:
    return daily_facts.filter(flag_col).selectExpr(
        "*",
        f"{DATE_COL} AS detected_at",
        f"'{change_type}' AS change_type",
        f"'{BASE_MATERIALITY[change_type]}' AS base_materiality",
    )


def detect_stale_events(
    daily_facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit an event on the day an active repository becomes stale."""
    evidence = json_object(
        "days_since_push",
        threshold_days=F.lit(settings.stale_after_days),
        detected_at="detected_at",
    )
    return _build_events_from_flag(daily_facts, "goes_stale", "went_stale").withColumns(
        {
            "before_value": F.lit("active"),
            "after_value": F.lit("stale"),
            "evidence": evidence,
        }
    )


def detect_spike_events(daily_facts: DataFrame) -> DataFrame:
    """Emit an event on the first day of a star spike. ``multiple`` is computed from the rounded rates shown to users."""
    multiple = rounded_ratio(
        "stars_per_day_recent * 1000", "stars_per_day_baseline * 1000", 2
    )
    evidence = json_object(
        "stars",
        "stars_per_day_recent",
        "stars_per_day_baseline",
        "multiple",
        "days_of_history",
        "detected_at",
    )
    return (
        with_star_rates(
            _build_events_from_flag(daily_facts, "starts_spike", "star_spike")
        )
        .withColumn("multiple", multiple)
        .withColumns(
            {
                "before_value": F.expr("string(stars_per_day_baseline)"),
                "after_value": F.expr("string(stars_per_day_recent)"),
                "evidence": evidence,
            }
        )
    )


def union_events(*event_sources: tuple[str, DataFrame]) -> DataFrame:
    """Union ``(source_model, events)`` pairs using the schema common to all detectors."""
    return union_all(
        events.selectExpr(*_COMMON_EVENT_COLUMNS, f"'{source}' AS source_model")
        for source, events in event_sources
    )


def score_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score materiality, adding one level for high-priority repositories and subtracting one for abandoned ones."""
    adjusted = events.selectExpr(
        "*",
        "if(priority = 'high', 1, 0) AS priority_adjustment",
        f"if(days_since_push >= {settings.abandoned_after_days}, -1, 0) AS abandonment_adjustment",
    )
    score = clamp_score(
        score_of("base_materiality")
        + F.expr("priority_adjustment + abandonment_adjustment")
    )
    return adjusted.withColumns(
        {"materiality_score": score, "materiality": level_of(score)}
    )


def with_calendar(events: DataFrame) -> DataFrame:
    """Add the week, month, ISO year and ISO week of ``detected_at``."""
    return events.withColumns(
        {
            "detected_week": week_start("detected_at"),
            "detected_month": month_start("detected_at"),
            "detected_iso_year": iso_year("detected_at"),
            "detected_iso_week": F.weekofyear("detected_at"),
        }
    )


def change_events(
    daily_facts: DataFrame,
    release_events: DataFrame,
    settings: Settings = DEFAULTS,
    metadata_events: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table from release events and daily facts (or their turning points), scanned once per detector.

    ``metadata_events`` is required if the daily facts cover only part of a repository's history.
    """
    events = union_events(
        (
            METADATA_SOURCE,
            (
                metadata_changes(get_period_start_days(daily_facts))
                if metadata_events is None
                else metadata_events
            ),
        ),
        (RELEASE_SOURCE, release_events),
        (ACTIVITY_SOURCE, detect_stale_events(daily_facts, settings)),
        (ACTIVITY_SOURCE, detect_spike_events(daily_facts)),
    )
    keyed_events = with_calendar(score_events(events, settings)).withColumn(
        "change_key", fingerprint(*EVENT_KEY)
    )
    return keyed_events.selectExpr(*FACT.columns)
