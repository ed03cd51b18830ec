"""Tests for analyses with no reference SQL query: sketch estimates (checked against exact counts) and proposals."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from changescope.analysis import estimates
from changescope.queries import analysis, expand_sql
from tests.builders import make_observation, sources, values
from tests.sql_comparison import run_sql


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark):
    staged_df = spark.range(60_000).selectExpr(
        "if(id % 97 = 0, NULL, id * 7919 % 30011) AS github_repo_id",
        "if(id % 5 = 0, '', string(id % 4001)) AS repo_owner",
        "date_add(DATE '2026-01-05', int(id % 14)) AS observed_date",
        "if(id % 1000 = 1, NULL, if(id % 3 = 0, 'a', 'b')) AS category",
        "if(id % 4 = 1, NULL, TIMESTAMP '2026-01-02 23:00:00Z') AS repo_pushed_at",
    )
    groups = defaultdict(list)
    for repo_id, owner, observed_date, category, pushed_at in values(
        staged_df.filter("github_repo_id IS NOT NULL")
    ):
        week = observed_date.isocalendar().week
        is_active = (
            pushed_at is not None and (observed_date - pushed_at.date()).days <= 7
        )
        for key in (
            ("week_category", week, category),
            ("week", week, None),
            ("category", None, category),
            ("all", None, None),
        ):
            groups[key].append((repo_id, owner, repo_id if is_active else None))
    actual_rows = values(estimates.estimate_active_repos(staged_df))
    assert len(actual_rows) == len(groups)
    for grain, week, category, observation_count, *approx_counts in actual_rows:
        rows = groups[grain, week and week.isocalendar().week, category]
        assert observation_count == len(rows)
        for estimate, column in zip(approx_counts, zip(*rows)):
            exact = len(set(column) - {None})
            assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_sample_log_estimates_are_close_to_exact_values(spark, data_dir):
    def run_exact_query(statement):
        return [
            tuple(row.values())
            for row in run_sql(expand_sql(statement), data_dir).to_pylist()
        ]

    weekly_df = analysis.approx_active_repos(spark, data_dir).filter("grain = 'week'")
    coverage = run_exact_query("SELECT week_start, repos FROM {{week_coverage}}")
    assert dict(values(weekly_df, "week_start", "approx_repos")) == pytest.approx(
        dict(coverage), abs=2
    )
    quantiles = run_exact_query(
        """SELECT week_start, category, n, q[1] AS p50, q[2] AS p90, q[3] AS p99
           FROM (SELECT date_trunc('week', observed_date)::DATE AS week_start, category, count(*) AS n,
                        quantile_disc(stars_per_day_recent, [0.5, 0.9, 0.99]) AS q
                 FROM {{activity_signals}} WHERE stars_per_day_recent IS NOT NULL GROUP BY ALL)"""
    )
    # These groups are small enough for the sketch to retain every value, so the quantiles are exact.
    assert set(values(analysis.approx_growth_quantiles(spark, data_dir))) == set(
        quantiles
    )


def test_growth_quantiles_are_input_values_within_rank_tolerance(spark):
    signals_df = spark.range(40_000).selectExpr(
        "DATE '2026-01-05' AS observed_date",
        "if(id < 3, NULL, 'a') AS category",
        "CAST(if(id % 11 = 0, NULL, id * id % 100003 / 7 - 50) AS DECIMAL(18,3)) AS stars_per_day_recent",
    )
    rates = values(
        signals_df.dropna(subset="stars_per_day_recent"),
        "stars_per_day_recent",
        "category",
    )
    actual_rows = values(estimates.compute_growth_quantiles(signals_df))
    assert [row[1] for row in actual_rows] == [None, "a"]
    for _, category, size, *quantiles in actual_rows:
        sorted_rates = [
            rate for rate, rate_category in rates if rate_category == category
        ]
        assert size == len(sorted_rates)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            tolerance = 0.001 * size + 1
            assert value in sorted_rates
            assert (
                bisect_left(sorted_rates, value) + 1 - tolerance
                <= probability * size
                <= bisect_right(sorted_rates, value) + tolerance
            )
