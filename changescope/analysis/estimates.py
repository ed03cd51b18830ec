"""Approximate aggregations using fixed-size sketches to bound memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import utc_date, week_start
from changescope.vocabulary import DATE_COL, REPO_ID_COL

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts at low cardinality.
_SKETCH_BITS = 14
# The rank error of a quantile is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2_000


def estimate_active_repos(staged: DataFrame, active_within_days: int = 7) -> DataFrame:
    """Estimate distinct repositories, owners and recently pushed repositories by week and category, with subtotals.

    HyperLogLog sketches are built once at the finest grain and merged to compute the subtotals.
    """
    is_active = F.datediff(DATE_COL, utc_date("repo_pushed_at")) <= active_within_days
    sketch_inputs = {
        "approx_repos": F.col(REPO_ID_COL),
        # Hash the owner name because the sketch ignores empty strings.
        "approx_owners": F.xxhash64("repo_owner"),
        "approx_active_repos": F.when(is_active, F.col(REPO_ID_COL)),
    }
    sketches = (
        staged.filter(f"{REPO_ID_COL} IS NOT NULL")
        .groupBy(week_start(DATE_COL).alias("week_start"), "category")
        .agg(
            F.expr("count(*) AS observations"),
            *(
                F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    return (
        sketches.cube("week_start", "category")
        .agg(
            F.expr(
                "array('week_category', 'week', 'category', 'all')[grouping_id()] AS grain"
            ),
            F.expr("sum(observations) AS observations"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
        .select("grain", "week_start", "category", "observations", *sketch_inputs)
    )


def compute_growth_quantiles(signals: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of recent star growth by week and category."""
    return (
        signals.filter("stars_per_day_recent IS NOT NULL")
        .groupBy(week_start(DATE_COL).alias("week_start"), "category")
        .agg(
            F.expr("count(*) AS observations"),
            F.percentile_approx(
                "stars_per_day_recent", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("p"),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )
