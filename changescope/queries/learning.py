"""Queries for predictions and forecasts from models trained on the observation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changescope.learning import activity, breaking_notes, categories
from changescope.plans.staging import (
    get_latest_repo_days,
    repo_days,
    stage_observations,
)
from changescope.sources.inputs import Sources, last_observed_day


def breaking_note_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each release's notes announce a breaking change."""
    sources = Sources(spark, data_dir)
    return breaking_notes.score_notes(
        breaking_notes.build_labelled_notes(sources.observations, sources.reviews)
    )


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each repository from its description, topics and language."""
    latest_df = get_latest_repo_days(
        stage_observations(Sources(spark, data_dir).observations)
    )
    return categories.suggest_categories(categories.build_labelled_profiles(latest_df))


def quiet_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each repository has no push in the 30 days after each of three cutoffs."""
    log_df = Sources(spark, data_dir).observations
    examples = activity.quiet_examples(
        repo_days(stage_observations(log_df)), last_observed_day(log_df)
    )
    return activity.score_inactivity_risk(examples)


def star_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each repository's star trend over the last 90 days and forecast 30 days ahead."""
    log_df = Sources(spark, data_dir).observations
    return activity.fit_star_trend(
        repo_days(stage_observations(log_df)), last_observed_day(log_df)
    )
