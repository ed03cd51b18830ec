"""Normalize and audit the manually maintained repository watchlist."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.keyed import latest_per_key
from changescope.operators.skew import salted_join
from changescope.vocabulary import DATE_COL, DEFAULT_CATEGORY, DEFAULT_PRIORITY

logger = logging.getLogger(__name__)


class EmptyWatchlistError(ValueError):
    """Raised when the watchlist has no repositories, which is always treated as a configuration error."""


def _with_name(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(
        "repo_full_name", F.nullif(F.btrim("repo", F.lit(" \t\r\n")), F.lit(""))
    )


def normalize_watchlist(entries_df: DataFrame) -> DataFrame:
    """Deduplicate by trimmed name, keeping the first entry in full, and fill in the default category and priority.

    Logs the number of skipped entries and raises :class:`EmptyWatchlistError` if no entries remain.
    """
    trimmed_df = _with_name(entries_df)
    total_count, named_count, distinct_count = trimmed_df.selectExpr(
        "count(*)", "count(repo_full_name)", "count(DISTINCT repo_full_name)"
    ).first()
    if distinct_count == 0:
        raise EmptyWatchlistError(
            f"none of the watchlist's {total_count} entries names a repository"
        )
    if distinct_count < total_count:
        logger.warning(
            "watchlist: skipped %d duplicate and %d nameless entries",
            named_count - distinct_count,
            total_count - named_count,
        )
    return (
        trimmed_df.filter("repo_full_name IS NOT NULL")
        .groupBy("repo_full_name")
        .agg(
            F.expr("min(struct(entry_no, category, priority, notes)) AS entry"),
            F.expr("count(*) AS entry_count"),
        )
        .select("repo_full_name", "entry.*", "entry_count")
        .fillna({"category": DEFAULT_CATEGORY, "priority": DEFAULT_PRIORITY})
    )


def skipped_entries(entries_df: DataFrame) -> DataFrame:
    """Return entries dropped by normalization, with the ``reason`` and, for duplicates, the retained entry number."""
    trimmed_df = _with_name(entries_df)
    first_entries_df = trimmed_df.groupBy("repo_full_name").agg(
        F.expr("min(entry_no) AS kept_entry_no")
    )
    return (
        salted_join(
            trimmed_df, first_entries_df, ["repo_full_name"], spread_by="entry_no"
        )
        .filter("entry_no IS DISTINCT FROM kept_entry_no")
        .selectExpr(
            "entry_no",
            "repo",
            "if(repo_full_name IS NULL, 'nameless', 'duplicate') AS reason",
            "kept_entry_no",
        )
    )


def watchlist_drift(watchlist_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Compare the normalized watchlist with the latest observation for each repository name in either input."""
    configured_df = watchlist_df.selectExpr(
        "repo_full_name",
        "entry_no",
        "category AS listed_category",
        "priority AS listed_priority",
    )
    latest_df = latest_per_key(
        observations_df, ["repo_full_name"], [DATE_COL, "id"]
    ).selectExpr(
        "repo_full_name",
        f"{DATE_COL} AS last_observed_date",
        "category AS logged_category",
        "priority AS logged_priority",
    )
    return configured_df.join(latest_df, "repo_full_name", "full").selectExpr(
        "repo_full_name",
        """CASE WHEN last_observed_date IS NULL THEN 'never_observed'
                WHEN entry_no IS NULL THEN 'dropped'
                WHEN listed_category <=> logged_category AND listed_priority <=> logged_priority THEN 'in_step'
                ELSE 'settings_changed' END AS status""",
        "* EXCEPT (repo_full_name, entry_no)",
    )
