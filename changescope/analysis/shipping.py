"""Release analytics: cadence, per-component version bumps, release note edits and detection latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changescope.functions.dates import hours_between, utc_date, week_start
from changescope.functions.versions import classify_version_change
from changescope.operators.ranking import exact_percentiles
from changescope.operators.rules import Rule, match_rules
from changescope.operators.sieve import bloom_filter_join
from changescope.operators.timeseries import with_previous
from changescope.plans.daily import with_new_releases
from changescope.plans.releases import RELEASE_DAY_COLUMNS, release_events, with_version
from changescope.sources.scratch import materialize
from changescope.vocabulary import DATE_COL, REPO_ID_COL


def release_cadence(
    daily_facts: DataFrame, log: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute release counts and intervals per repository, and flag repositories with pushes but no releases.

    A repository has at most one release and one push date per observed day, which bounds the aggregation buffers.
    """
    # Keep only each repository's first day and days with a new release or a changed push timestamp.
    activity_days = materialize(
        with_previous(daily_facts, REPO_ID_COL, DATE_COL, ["repo_pushed_at"])
        .filter(
            "is_new_release OR days_of_history = 1 OR repo_pushed_at IS DISTINCT FROM previous_repo_pushed_at"
        )
        .select(*RELEASE_DAY_COLUMNS, "repo_pushed_at"),
        "push_days",
    )
    push_stats = (
        activity_days.groupBy(REPO_ID_COL)
        .agg(
            F.min(DATE_COL).alias("first_day"),
            F.collect_set(utc_date("repo_pushed_at")).alias("dates"),
        )
        .selectExpr(
            REPO_ID_COL,
            "bigint(size(filter(dates, day -> day >= first_day))) AS push_days",
        )
    )
    release_stats = (
        with_previous(
            release_events(activity_days, log, rules),
            REPO_ID_COL,
            "detected_at",
            ["detected_at"],
        )
        .selectExpr("*", "datediff(detected_at, previous_detected_at) AS interval_days")
        .groupBy(REPO_ID_COL)
        .agg(
            F.expr("count(*) AS releases"),
            F.expr("count_if(has_breaking_markers) AS breaking_releases"),
            F.expr("max(detected_at) AS last_release_on"),
            F.expr("median(interval_days) AS median_interval_days"),
            F.expr("max(interval_days) AS longest_interval_days"),
        )
    )
    return (
        push_stats.join(release_stats, REPO_ID_COL, "left")
        .fillna(0, ["releases", "breaking_releases"])
        .selectExpr(
            "* EXCEPT (push_days)",
            "push_days",
            "push_days > 0 AND releases = 0 AS pushes_without_releases",
        )
    )


def component_releases(repo_days: DataFrame) -> DataFrame:
    """Compare each versioned release with the previous tag of the same component.

    Monorepos interleave tags from several packages, so the repository's previous tag may not be comparable.
    """
    tag_changes = with_new_releases(repo_days).filter(
        "latest_release_tag IS DISTINCT FROM previous_latest_release_tag"
    )
    versioned_tags = with_version(tag_changes, "latest_release_tag").filter(
        "version IS NOT NULL"
    )
    component_window = Window.partitionBy(REPO_ID_COL, "tag_prefix").orderBy(DATE_COL)
    return (
        versioned_tags.withColumns(
            {
                "previous_component_tag": F.lag("latest_release_tag").over(
                    component_window
                ),
                "previous_version": F.lag("version").over(component_window),
            }
        )
        .filter("is_new_release")
        .withColumn(
            "bump",
            F.coalesce(
                classify_version_change("previous_version", "version"), F.lit("first")
            ),
        )
        .selectExpr(
            REPO_ID_COL,
            f"{DATE_COL} AS detected_at",
            "latest_release_tag AS release_tag",
            "tag_prefix",
            "previous_component_tag",
            "bump",
        )
    )


def with_notes_hash(log: DataFrame) -> DataFrame:
    """Add ``notes_hash``, which lets :func:`release_note_edits` compare notes without shuffling them."""
    return log.withColumn("notes_hash", F.sha2("latest_release_body", 256))


def release_note_edits(
    repo_days: DataFrame, log: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Detect release note edits under the same tag, and report the rules that match before and after each edit.

    ``repo_days`` must include ``notes_hash``. The note text is joined from ``log`` only for the detected edits.
    """
    note_versions = materialize(
        with_previous(
            repo_days,
            REPO_ID_COL,
            DATE_COL,
            ["observation_id", "latest_release_tag", "notes_hash"],
        )
        .filter(
            "latest_release_tag = previous_latest_release_tag AND notes_hash IS DISTINCT FROM previous_notes_hash"
        )
        .selectExpr(
            REPO_ID_COL,
            f"{DATE_COL} AS edited_on",
            "latest_release_tag AS release_tag",
            "stack(2, false, previous_observation_id, true, observation_id) AS (is_edited, id)",
        ),
        "note_versions",
    )
    note_texts = bloom_filter_join(
        log.selectExpr("id", "latest_release_body AS notes"), note_versions, ["id"]
    )
    return (
        match_rules(note_texts, "notes", rules)
        .groupBy(REPO_ID_COL, "edited_on", "release_tag")
        .agg(
            F.expr(
                "nvl(max(length(notes)) FILTER (WHERE NOT is_edited), 0) AS chars_before"
            ),
            F.expr(
                "nvl(max(length(notes)) FILTER (WHERE is_edited), 0) AS chars_after"
            ),
            F.expr(
                "max(matched_marker_ids) FILTER (WHERE NOT is_edited) AS markers_before"
            ),
            F.expr("max(matched_marker_ids) FILTER (WHERE is_edited) AS markers_after"),
        )
        .selectExpr(
            "*",
            "markers_before IS NULL AND markers_after IS NOT NULL AS became_breaking",
        )
    )


def detection_delay(repo_days: DataFrame) -> DataFrame:
    """Compute weekly statistics on the latency, in hours, between release publication and detection."""
    delays = materialize(
        with_new_releases(repo_days)
        .filter("is_new_release")
        .select(
            week_start(DATE_COL).alias("detected_week"),
            hours_between("latest_release_published_at", "observed_at").alias("hours"),
        ),
        "delays",
    )
    weekly_stats = delays.groupBy("detected_week").agg(
        F.expr("count(*) AS releases"),
        F.expr("count_if(hours IS NULL) AS undated"),
        F.expr("count_if(hours > 24) AS over_24_hours"),
        F.expr("max(hours) AS max_hours"),
    )
    percentiles = exact_percentiles(
        delays, ["detected_week"], "hours", {"median_hours": 50, "p95_hours": 95}
    )
    return weekly_stats.join(percentiles, "detected_week", "left").selectExpr(
        "* EXCEPT (max_hours)", "max_hours"
    )
