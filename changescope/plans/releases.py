"""Parse release tags, match rules against release notes and classify releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions import versions
from changescope.functions.json import json_object
from changescope.functions.materiality import base_level
from changescope.operators.columns import with_column_no_pushdown
from changescope.operators.keyed import latest_per_key
from changescope.operators.rules import Rule, match_rules
from changescope.operators.sieve import apply_bloom_filter
from changescope.vocabulary import DATE_COL, LABEL_COLUMNS, REPO_ID_COL

# Daily fact columns needed to build a release event.
RELEASE_DAY_COLUMNS = (
    "observation_id",
    REPO_ID_COL,
    DATE_COL,
    *LABEL_COLUMNS,
    "days_since_push",
    "is_new_release",
    "previous_latest_release_tag",
)


def with_version(df: DataFrame, tag_col: str) -> DataFrame:
    """Parse a tag and add the ``version`` array, its three parts, the prefix, prerelease label and CalVer flag."""
    return df.withColumns(
        {
            "is_calver_tag": versions.is_date_version(tag_col),
            "version": versions.version_numbers(tag_col),
            "tag_prefix": versions.tag_prefix(tag_col),
            "prerelease_label": versions.prerelease_label(tag_col),
        }
    ).selectExpr(
        "*",
        *(
            f"version[{index}] AS {part}"
            for index, part in enumerate(versions.VERSION_PARTS)
        ),
    )


def version_catalog(observations_df: DataFrame) -> DataFrame:
    """Parse every distinct release tag in the observation log."""
    tags_df = (
        observations_df.selectExpr("latest_release_tag AS tag").dropna().distinct()
    )
    return with_version(tags_df, "tag").select(
        "tag",
        "is_calver_tag",
        *versions.VERSION_PARTS,
        "tag_prefix",
        "prerelease_label",
    )


def find_marker_matches(observations_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rules matching each distinct release note. Notes repeat daily, so they are deduplicated first."""
    notes_df = observations_df.select("latest_release_body").dropna().distinct()
    return match_rules(notes_df, "latest_release_body", rules).selectExpr(
        "sha2(latest_release_body, 256) AS body_sha256",
        "markers_matched",
        "matched_marker_ids",
        "matched_text",
    )


def new_releases(daily_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Return each day with a new release tag, with the old and new tags and the release name, date and ``notes``.

    Notes are joined from ``observations_df`` for these days only, which keeps them out of the daily window operations.
    Notes for other days are filtered out during the scan. ``daily_df`` is read twice and should be materialized.
    """
    release_days_df = daily_df.filter("is_new_release").selectExpr(
        "observation_id",
        REPO_ID_COL,
        f"{DATE_COL} AS detected_at",
        *LABEL_COLUMNS,
        "days_since_push",
        "previous_latest_release_tag AS before_value",
    )
    details_df = observations_df.filter("latest_release_tag IS NOT NULL").selectExpr(
        "id AS observation_id",
        "latest_release_tag AS after_value",
        "latest_release_name AS release_name",
        "latest_release_published_at AS release_published_at",
        "coalesce(latest_release_is_prerelease, false) AS is_github_prerelease",
        "latest_release_body AS notes",
    )
    return release_days_df.join(
        apply_bloom_filter(details_df, release_days_df, ["observation_id"]),
        "observation_id",
    )


def classify_releases(new_releases_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Classify new releases as breaking, major, minor, patch or unclassified.

    A rule match in the notes takes precedence over version numbers. Versions are compared only when their tag prefixes
    match, and a release whose version bump cannot be determined is kept as unclassified.
    """
    releases_df = with_version(
        match_rules(new_releases_df, "notes", rules), "after_value"
    ).withColumns(
        {
            "previous_version": versions.version_numbers("before_value"),
            "previous_tag_prefix": versions.tag_prefix("before_value"),
            "has_breaking_markers": F.expr("markers_matched > 0"),
        }
    )
    version_changes_df = releases_df.withColumn(
        "step", versions.classify_version_change("previous_version", "version")
    )
    change_type = F.expr("""CASE WHEN has_breaking_markers THEN 'breaking_release'
                WHEN tag_prefix = previous_tag_prefix AND step IN ('major', 'minor', 'patch') THEN step || '_release'
                ELSE 'release_unclassified' END""")
    evidence = json_object(
        previous_tag="before_value",
        new_tag="after_value",
        published_at="release_published_at",
        breaking_markers="matched_marker_ids",
        matched_text="matched_text",
        detected_at="detected_at",
    )
    return (
        with_column_no_pushdown(version_changes_df, "change_type", change_type)
        .withColumns(
            {"base_materiality": base_level("change_type"), "evidence": evidence}
        )
        .drop("notes", "step")
    )


def release_events(
    daily_df: DataFrame, observations_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one classified event per new release tag."""
    return classify_releases(new_releases(daily_df, observations_df), rules)


def get_latest_release_verdicts(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_breaking`` verdict for each ``repo_full_name`` and ``release_tag``."""
    key_columns = ["repo_full_name", "release_tag"]
    valid_reviews_df = reviews_df.dropna(subset=[*key_columns, "is_breaking"])
    return latest_per_key(
        valid_reviews_df, key_columns, ["reviewed_at", "review_id"]
    ).select(*key_columns, "is_breaking")
