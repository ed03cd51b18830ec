"""Cluster repositories and owners linked by shared names, transfers or forks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.json import nested_id
from changescope.functions.text import ascii_lower
from changescope.operators.graph import group_linked_members, find_roots
from changescope.operators.skew import salted_join
from changescope.plans.staging import get_latest_repo_days, stage_observations
from changescope.sources.scratch import materialize
from changescope.vocabulary import REPO_ID_COL


def _get_observed_values(log: DataFrame, requested_col: str, api_col: str) -> DataFrame:
    """Unpivot two staged columns into rows of repository id and lower-cased ``value``, across all history."""
    pairs = (
        stage_observations(log)
        .filter(f"{REPO_ID_COL} IS NOT NULL")
        .select(REPO_ID_COL, requested_col, api_col)
        .distinct()
    )
    return pairs.select(
        REPO_ID_COL,
        F.explode(F.array(ascii_lower(requested_col), ascii_lower(api_col))).alias(
            "value"
        ),
    )


def identity_clusters(log: DataFrame) -> DataFrame:
    """Cluster repository ids that have shared a name through renames, transfers or re-creation."""
    clusters = group_linked_members(
        _get_observed_values(log, "repo_full_name", "api_full_name"),
        member=REPO_ID_COL,
        link="value",
    )
    return clusters.toDF(REPO_ID_COL, "cluster_id", "cluster_size", "cluster_names")


def group_owners_by_transfers(log: DataFrame) -> DataFrame:
    """Group owners connected by repository transfers."""
    groups = group_linked_members(
        _get_observed_values(log, "repo_owner", "api_repo_owner"),
        member="value",
        link=REPO_ID_COL,
    )
    return groups.toDF("owner_name", "group_name", "group_owners", "group_repos")


def fork_families(log: DataFrame) -> DataFrame:
    """Resolve each repository to the root of its fork tree and add the tree's repository and star counts."""
    repos = materialize(
        get_latest_repo_days(stage_observations(log, ["parent"])).select(
            REPO_ID_COL, nested_id("payload.parent").alias("parent_repo_id"), "stars"
        ),
        "parents",
    )
    repos_with_roots = repos.join(
        find_roots(repos, REPO_ID_COL, "parent_repo_id"), REPO_ID_COL
    )
    family_totals = repos_with_roots.groupBy("root").agg(
        F.expr("count(*) AS family_size"), F.expr("sum(nvl(stars, 0)) AS family_stars")
    )
    return salted_join(
        repos_with_roots, family_totals, ["root"], spread_by=REPO_ID_COL
    ).selectExpr(
        REPO_ID_COL,
        "parent_repo_id",
        "root AS root_repo_id",
        "int(depth) AS fork_depth",
        "family_size",
        "family_stars",
    )
