"""Find unwatched repositories related to the watchlist and score them for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.json import nested_id
from changescope.functions.text import ascii_lower, distinct_items, owner_of
from changescope.operators.skew import salted_join
from changescope.plans.staging import (
    NEWEST_FIRST,
    get_latest_repo_days,
    stage_observations,
)
from changescope.sources.schemas import TableSchema
from changescope.sources.scratch import materialize
from changescope.vocabulary import DATE_COL, REPO_ID_COL

CANDIDATES = TableSchema(
    "review_candidates",
    """
    github_repo_id bigint NOT NULL, repo_full_name string NOT NULL, score double NOT NULL, relations string,
    suggested_category string, closest_watched_repo string, stars int
    """,
)

# Weight of each relation type in a candidate's score.
_RELATION_WEIGHTS = {
    "upstream_of_watched": 3.0,
    "fork_of_watched": 2.0,
    "same_owner": 1.0,
    "shared_topic": 0.5,
}


def _get_latest_repos(log: DataFrame, watchlist_names: DataFrame) -> DataFrame:
    """Return the latest record per repository, with ``is_watched`` set if any current or former name is watched."""
    last_seen_expr = f"struct(observation_id, {DATE_COL}, api_full_name, category, stars, topic_list, payload.parent)"
    latest_by_name = (
        stage_observations(log, ["parent"])
        .filter(f"{REPO_ID_COL} IS NOT NULL")
        .groupBy(REPO_ID_COL, "repo_full_name")
        .agg(F.expr(f"min_by({last_seen_expr}, {NEWEST_FIRST}) AS last_seen"))
        .select(REPO_ID_COL, "repo_full_name", "last_seen.*")
    )
    name_variants = F.array(ascii_lower("repo_full_name"), ascii_lower("api_full_name"))
    watched = latest_by_name.select(
        REPO_ID_COL, F.explode(name_variants).alias("name")
    ).join(watchlist_names, "name", "left_semi")
    return (
        get_latest_repo_days(latest_by_name)
        .join(
            watched.selectExpr(REPO_ID_COL, "true AS is_watched").distinct(),
            REPO_ID_COL,
            "left",
        )
        .select(
            REPO_ID_COL,
            F.coalesce("api_full_name", "repo_full_name").alias("repo_full_name"),
            "category",
            "stars",
            distinct_items("topic_list").alias("topics"),
            nested_id("parent").alias("parent_id"),
            F.get_json_object("parent", "$.full_name").alias("parent_name"),
            F.expr("is_watched IS TRUE AS is_watched"),
        )
    )


def _get_relation_keys(repos: DataFrame, upstream: str, fork: str) -> DataFrame:
    """Explode each repository into one row per (``relation``, ``trait``) join key."""
    relation_keys_expr = f"""inline(concat(
        array(named_struct('relation', 'upstream_of_watched', 'trait', string({upstream})),
              named_struct('relation', 'fork_of_watched', 'trait', string({fork})),
              named_struct('relation', 'same_owner', 'trait', owner)),
        transform(nvl(topics, array()), topic -> named_struct('relation', 'shared_topic', 'trait', topic))))"""
    return (
        repos.withColumn("owner", ascii_lower(owner_of("repo_full_name")))
        .selectExpr(
            REPO_ID_COL, "repo_full_name", "category", "stars", relation_keys_expr
        )
        .filter("trait IS NOT NULL")
    )


def score_related_candidates(
    log: DataFrame, watchlist: DataFrame, min_score: float = 1.0
) -> DataFrame:
    """Score repositories that appear in the log but not in the normalised watchlist.

    Candidates are the parents of logged forks and repositories that are no longer listed. A candidate scores for
    being the upstream or a fork of a watched repository, for sharing its owner, and for each shared topic; topics
    spread across more categories get less weight. Watched repositories are pre-aggregated per trait to avoid a
    pairwise join of repositories.
    """
    watchlist_names = watchlist.select(
        ascii_lower("repo_full_name").alias("name")
    ).distinct()
    known_repos = materialize(_get_latest_repos(log, watchlist_names), "known_repos")
    parents = (
        known_repos.dropna(subset=["parent_id", "parent_name"])
        .groupBy(F.col("parent_id").alias(REPO_ID_COL))
        .agg(F.min("parent_name").alias("repo_full_name"))
        .join(known_repos, REPO_ID_COL, "left_anti")
        .join(
            watchlist_names, ascii_lower("repo_full_name") == F.col("name"), "left_anti"
        )
    )
    candidates = known_repos.filter("NOT is_watched").unionByName(
        parents, allowMissingColumns=True
    )
    watched_stats = (
        _get_relation_keys(
            known_repos.filter("is_watched"), upstream="parent_id", fork=REPO_ID_COL
        )
        .groupBy("relation", "trait", "category")
        .agg(
            F.expr("count(*) AS repos"),
            F.expr(
                "min_by(repo_full_name, (-nvl(stars, 0L), repo_full_name)) AS example"
            ),
        )
        .selectExpr(
            "*", "repos / sum(repos) OVER (PARTITION BY relation, trait) AS share"
        )
    )
    weight_cases = " ".join(
        f"WHEN '{relation}' THEN {weight}"
        for relation, weight in _RELATION_WEIGHTS.items()
    )
    strength_expr = """CASE relation WHEN 'upstream_of_watched' THEN repos
                                WHEN 'shared_topic' THEN share * share ELSE share END"""
    candidate_keys = _get_relation_keys(
        candidates, upstream=REPO_ID_COL, fork="parent_id"
    ).drop("category")
    # Cast weights to decimal so that their sum does not depend on row order.
    matches = salted_join(
        candidate_keys,
        watched_stats,
        ["relation", "trait"],
        spread_by=REPO_ID_COL,
        how="inner",
    ).selectExpr(
        "*",
        f"CAST(CASE relation {weight_cases} END * {strength_expr} AS DECIMAL(18,4)) AS weight",
    )
    return (
        matches.groupBy(REPO_ID_COL, "repo_full_name", "stars", "category")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("collect_set(relation) AS relations"),
            F.expr("min(named_struct('rank', -weight, 'example', example)) AS closest"),
        )
        .groupBy(REPO_ID_COL, "repo_full_name", "stars")
        .agg(
            F.expr("double(sum(weight)) AS score"),
            F.expr(
                "array_join(sort_array(array_distinct(flatten(collect_set(relations)))), ',') AS relations"
            ),
            F.expr(
                "min_by(category, (category IS NULL, -weight, category)) AS suggested_category"
            ),
            F.expr("min(closest).example AS closest_watched_repo"),
        )
        .filter(F.col("score") >= min_score)
        .selectExpr(*CANDIDATES.columns)
    )
