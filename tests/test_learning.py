"""Test model performance on held-out data, data leakage and invariance to irrelevant input changes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from changescope import Sources
from changescope.learning import activity, breaking_notes, categories
from changescope.plans.staging import (
    get_latest_repo_days,
    repo_days,
    stage_observations,
)
from changescope.queries import learning
from changescope.sources.schemas import RELEASE_REVIEWS
from tests.builders import at, day, log, make_observation, table, values


def compute_holdout_auc(scored_df, probability_column):
    rows = values(
        scored_df.filter("data_split = 'test' AND label IS NOT NULL"),
        "label",
        probability_column,
    )
    positives, negatives = (
        [score for label, score in rows if label == target_label]
        for target_label in (True, False)
    )
    return np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )


def test_breaking_note_classifier_meets_auc_threshold_without_label_leakage(
    spark, data_dir
):
    scored_df = learning.breaking_note_classifier(spark, data_dir)
    assert compute_holdout_auc(scored_df, "breaking_probability") >= 0.9
    inputs = Sources(spark, data_dir)
    flipped_df = breaking_notes.build_labelled_notes(
        inputs.observations, inputs.reviews
    ).withColumn("label", F.expr("if(data_split = 'test', NOT label, label)"))
    columns = ("repo_full_name", "release_tag", "breaking_probability")
    assert values(
        breaking_notes.score_notes(flipped_df.repartition(5)), *columns
    ) == values(scored_df, *columns)


def test_releases_use_latest_notes_and_review_and_split_by_first_seen(spark):
    def make_release(day_number, tag, notes="notes"):
        return make_observation(
            1, day_number, latest_release_tag=tag, latest_release_body=notes
        )

    observations = [
        make_release(5, "a"),
        make_release(7, "a", "edited"),
        make_release(8, "a", None),
        make_release(6, "b"),
    ]
    reviews = [
        ("a", False, at(1)),
        ("a", True, at(1)),
        ("a", None, at(2)),
        ("b", False, at(1)),
        ("c", None, at(1)),
    ]
    reviews_df = table(
        spark,
        RELEASE_REVIEWS.ddl,
        [(review_id, "org/repo1", *row) for review_id, row in enumerate(reviews)],
    )
    notes_df = breaking_notes.build_labelled_notes(
        log(spark, [*observations, make_release(9, "c"), make_release(50, None)]),
        reviews_df,
    )
    assert values(
        notes_df, "release_tag", "first_seen", "notes", "label", "data_split"
    ) == [
        ("a", day(5), "edited", True, "train"),
        ("b", day(6), "notes", False, "test"),
        ("c", day(9), "notes", None, "unlabelled"),
    ]


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([True, True], 0.75)])
def test_score_notes_falls_back_to_base_rate_with_fewer_than_two_classes(
    spark, labels, expected
):
    rows = [
        {"label": label, "data_split": "train", "notes": "x"} for label in labels
    ] + [{"data_split": "unlabelled"}]
    ddl = "repo_full_name string, release_tag string, first_seen date, notes string, label boolean, data_split string"
    assert set(
        values(
            breaking_notes.score_notes(table(spark, ddl, rows)), "breaking_probability"
        )
    ) == {expected}


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, data_dir):
    holdout_df = learning.category_suggestion(spark, data_dir).filter(
        "data_split = 'test'"
    )
    assert (
        np.mean(
            [
                label == suggested
                for label, suggested in values(
                    holdout_df, "label", "suggested_category"
                )
            ]
        )
        >= 0.8
    )


def get_suggestions_by_repo(spark, observations):
    profiles_df = categories.build_labelled_profiles(
        get_latest_repo_days(stage_observations(log(spark, observations)))
    )
    rows = values(
        categories.suggest_categories(profiles_df),
        "github_repo_id",
        "suggested_category",
        "confidence",
    )
    return {repo_id: tuple(suggestion) for repo_id, *suggestion in rows}


def test_suggestions_ignore_topic_order_test_labels_and_null_versus_empty(spark):
    suggestions = get_suggestions_by_repo(
        spark,
        [
            make_observation(1, 1, category="mcp-servers", topics=["stdio"]),
            make_observation(
                2, 1, category="model-serving", description="Fast inference"
            ),
            make_observation(
                5, 1, category="orchestration", topics=["stdio", "x", None]
            ),
            make_observation(6, 1, category="Orchestration", topics=["x", "stdio"]),
            make_observation(7, 1, category=None),
            make_observation(
                8,
                1,
                category="unclassified",
                topics=[],
                description="",
                primary_language="",
            ),
        ],
    )
    assert (
        suggestions[5] == suggestions[6]
        and suggestions[5][0] == "mcp-servers"
        and suggestions[7] == suggestions[8]
    )


def test_suggestions_with_one_or_no_training_labels(spark):
    assert get_suggestions_by_repo(
        spark, [make_observation(1, 1), make_observation(2, 1, category=None)]
    )[2] == ("orchestration", 1.0)
    assert get_suggestions_by_repo(spark, [make_observation(5, 1)]) == {5: (None, None)}


def test_large_vocabulary_is_not_truncated(spark):
    profiles_df = spark.range(300_000).selectExpr(
        "id AS github_repo_id",
        "if(id % 2 = 0, 'mcp-servers', 'orchestration') AS label",
        "'train' AS data_split",
        "array(string(id)) AS terms",
    )
    suggestions_df = categories.suggest_categories(profiles_df)
    results_df = suggestions_df.selectExpr(
        "label = suggested_category AS is_right", "confidence"
    )
    assert values(results_df.distinct()) == [(True, 0.75)]


def test_quiet_risk_model_meets_auc_threshold(spark, data_dir):
    assert (
        compute_holdout_auc(
            learning.quiet_risk_model(spark, data_dir), "quiet_probability"
        )
        >= 0.9
    )


def test_features_do_not_leak_data_after_cutoff(spark):
    observations = [
        make_observation(repo_id, 5, repo_pushed_at=at(3)) for repo_id in (1, 2, 3)
    ]
    observations += [
        make_observation(1, 40, repo_pushed_at=at(3)),
        make_observation(2, 11, repo_pushed_at=at(11), is_archived=True),
        make_observation(3, 20),
    ]
    observations += [make_observation(4, 41, repo_pushed_at=at(41))]
    examples_df = activity.quiet_examples(
        repo_days(stage_observations(log(spark, observations))), day(70)
    )
    train_df = examples_df.filter("data_split = 'train'")
    assert values(train_df, "github_repo_id", "cutoff", "idle_days", "label") == [
        (1, day(10), 7, True),
        (2, day(10), 7, False),
        (3, day(10), 7, None),
    ]
    assert train_df.drop("github_repo_id", "label", "next_push").distinct().count() == 1
    assert values(examples_df.filter("github_repo_id = 4"), "data_split", "label") == [
        ("score", None)
    ]


def test_star_trend_matches_least_squares_fit(spark):
    stars_by_day = {
        day_number: day_number * day_number % 97 + 3 * day_number
        for day_number in range(10, 101, 3)
    }
    observations = [
        make_observation(1, day_number, stars=stars)
        for day_number, stars in {9: 10**6, 11: None, **stars_by_day}.items()
    ]
    observations += [
        make_observation(2, day_number, stars=2**31 - 1) for day_number in range(90, 97)
    ]
    observations += [make_observation(3, 100, stars=1), make_observation(4, 1, stars=1)]
    fits = values(
        activity.fit_star_trend(
            repo_days(stage_observations(log(spark, observations))), day(100)
        )
    )
    coefficients = np.polyfit(list(stars_by_day), list(stars_by_day.values()), 1)
    assert fits[0] == pytest.approx(
        (1, len(stars_by_day), coefficients[0], np.polyval(coefficients, 130))
    )
    assert fits[1:] == [(2, 7, 0, 2**31 - 1), (3, 1, None, None), (4, 0, None, None)]
