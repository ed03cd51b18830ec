"""Forecast repository inactivity and star counts over a 30-day horizon."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import date_literal, utc_date
from changescope.learning.classify import with_probability
from changescope.sources.scratch import materialize
from changescope.vocabulary import DATE_COL, REPO_ID_COL

# Number of horizons between each split's cutoff and the latest observation date.
_SPLITS = {"train": 2, "test": 1, "score": 0}


def quiet_examples(
    daily_observations: DataFrame, last_day: date | None, horizon_days: int = 30
) -> DataFrame:
    """Build point-in-time features for each repository at three cutoffs, labelled true if the horizon had no push.

    Features use only observations up to the cutoff. ``label`` is null when no push timestamp was
    observed in the following horizon, which is always the case for the last cutoff.
    """
    cutoffs = ", ".join(
        f"'{split}', date_sub(last_day, {offset * horizon_days})"
        for split, offset in _SPLITS.items()
    )
    observations_by_cutoff = (
        daily_observations.filter("repo_pushed_at IS NOT NULL")
        .withColumns(
            {
                "last_day": date_literal(last_day),
                "push_date": utc_date("repo_pushed_at"),
            }
        )
        .selectExpr("*", f"stack({len(_SPLITS)}, {cutoffs}) AS (data_split, cutoff)")
        .selectExpr("*", f"datediff({DATE_COL}, cutoff) AS age")
        .filter(f"age <= {horizon_days}")
    )
    is_recent = f"age <= 0 AND age > -{horizon_days}"
    return (
        observations_by_cutoff.groupBy(REPO_ID_COL, "cutoff", "data_split")
        .agg(
            F.expr("max(repo_pushed_at) FILTER (WHERE age <= 0) AS last_push"),
            F.expr("max(repo_pushed_at) FILTER (WHERE age > 0) AS next_push"),
            F.expr(
                f"max_by(is_archived, {DATE_COL}) FILTER (WHERE age <= 0) AS is_archived"
            ),
            F.expr(f"count_if({is_recent}) AS recent_days"),
            F.expr(
                f"count_if({is_recent} AND datediff({DATE_COL}, push_date) <= 1) AS busy_days"
            ),
            F.expr(
                f"count_if({is_recent} AND datediff({DATE_COL}, push_date) <= 7) AS active_days"
            ),
        )
        .filter("last_push IS NOT NULL")
        .withColumn("idle_days", F.datediff("cutoff", utc_date("last_push")))
        .withColumn("label", F.expr("next_push <= last_push"))
    )


def score_inactivity_risk(examples: DataFrame) -> DataFrame:
    """Add ``quiet_probability`` from a logistic regression on idle days, recent push frequency and archived status."""
    features = F.expr(
        """array(log1p(greatest(idle_days, 0)), double(idle_days < 0), double(is_archived IS TRUE),
                 busy_days / (recent_days + 1), active_days / (recent_days + 1))"""
    )
    features_df = materialize(examples, "quiet_examples").withColumn(
        "features", array_to_vector(features)
    )
    return with_probability(
        features_df, LogisticRegression(regParam=0.01, maxIter=30), "quiet_probability"
    ).select(
        REPO_ID_COL, "cutoff", "data_split", "idle_days", "label", "quiet_probability"
    )


def fit_star_trend(
    daily_observations: DataFrame,
    last_day: date | None,
    window_days: int = 90,
    horizon_days: int = 30,
    min_points: int = 7,
) -> DataFrame:
    """Fit a least-squares line to each repository's star counts in the window and extrapolate to the horizon.

    The sums are integers, so the fit does not depend on row order and a constant count gives a slope of exactly zero.
    """
    points = daily_observations.withColumn(
        "age", F.datediff(DATE_COL, date_literal(last_day))
    ).selectExpr(
        REPO_ID_COL,
        f"if(age >= -{window_days} AND stars IS NOT NULL, named_struct('x', bigint(age), 'y', stars), NULL) AS p",
    )
    slope = "try_divide(points * xy - x * y, points * xx - x * x)"
    return (
        points.groupBy(REPO_ID_COL)
        .agg(
            F.expr("count(p) AS points"),
            F.expr("sum(p.x) AS x"),
            F.expr("sum(p.y) AS y"),
            F.expr("sum(p.x * p.x) AS xx"),
            F.expr("sum(p.x * p.y) AS xy"),
        )
        .selectExpr("*", f"if(points >= {min_points}, {slope}, NULL) AS slope")
        .selectExpr(
            REPO_ID_COL,
            "points",
            "slope AS stars_per_day",
            f"try_divide(y + slope * ({horizon_days} * points - x), points) AS stars_in_{horizon_days}_days",
        )
    )
