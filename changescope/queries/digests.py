"""Queries that render the weekly digest as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changescope.jobs.digest import render_digests, render_pages
from changescope.plans import documents
from changescope.plans.marts import with_iso_week
from changescope.plans.model import ChangeModel
from changescope.queries.marts import weekly_digest, weekly_event_groups
from changescope.settings import DEFAULTS, Settings
from changescope.sources.inputs import Sources
from changescope.sources.scratch import create_scratch_folder
from changescope.vocabulary import REPO_ID_COL


def digest_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count digest entries per ISO week."""
    return documents.digest_index(
        with_iso_week(weekly_event_groups(spark, data_dir, settings))
    )


def digest_evidence_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the evidence for each digest entry: release note excerpts, rules, dates and metrics."""
    return documents.evidence_line_table(weekly_event_groups(spark, data_dir, settings))


def digest_entries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each digest entry's headline and Markdown block."""
    return documents.digest_entries(weekly_digest(spark, data_dir, settings)).select(
        "week_label",
        "digest_rank",
        "detected_week",
        REPO_ID_COL,
        "change_type",
        "materiality",
        "headline",
        "markdown",
    )


def digest_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one Markdown file per week as of the log's latest date and return the paragraphs."""
    model = ChangeModel(
        Sources(spark, data_dir), settings, stored=["daily", "digest", "coverage"]
    )
    return render_digests(
        model.digest,
        model.coverage,
        create_scratch_folder(spark, "digests"),
        model.last_day,
    ).paragraphs


def digest_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_bytes: int = 4096,
) -> DataFrame:
    """Write each weekly document as numbered, size-limited pages and return the paragraphs with their pages."""
    model = ChangeModel(
        Sources(spark, data_dir), settings, stored=["daily", "digest", "coverage"]
    )
    folder = create_scratch_folder(spark, "pages")
    return render_pages(
        model.digest, model.coverage, folder, model.last_day, max_bytes
    ).paragraphs
