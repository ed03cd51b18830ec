"""Stage the raw observation and run logs, and deduplicate to one observation per repository and day."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import utc_date
from changescope.functions.json import as_integer, fingerprint
from changescope.functions.text import name_of, owner_of, sorted_list_text
from changescope.operators.keyed import first_per_key
from changescope.operators.payloads import build_string_struct_type, with_json_object
from changescope.operators.repeats import find_duplicate_candidates
from changescope.operators.sieve import split_by_bloom_filter
from changescope.operators.skew import salted_join
from changescope.sources.scratch import materialize
from changescope.vocabulary import DATE_COL, REPO_ID_COL, STATE_COLUMNS

# When a repository has multiple observations on one day, deduplication keeps the first in this order.
TIE_BREAK_COLUMNS = ("repo_full_name", "observation_id")
# Sort keys that let ``min_by`` select a repository's first or last day directly from staged rows.
OLDEST_FIRST = f"({DATE_COL}, {', '.join(TIE_BREAK_COLUMNS)})"
NEWEST_FIRST = f"(-unix_date({DATE_COL}), {', '.join(TIE_BREAK_COLUMNS)})"


def _with_payload(observations_df: DataFrame, extra_fields: Sequence[str]) -> DataFrame:
    """Add the ``payload`` struct, parsing the JSON unless the warehouse's precomputed id and name are sufficient."""
    if extra_fields or "api_identity" not in observations_df.columns:
        return with_json_object(
            observations_df,
            "raw_repo_payload",
            build_string_struct_type(["id", "full_name", *extra_fields]),
            "payload",
        )
    missing_identity_error = F.raise_error(
        "the log holds files written by another tool; import them with copy-logs"
    )
    return observations_df.withColumn(
        "payload", F.coalesce("api_identity", missing_identity_error)
    )


def stage_observations(
    observations_df: DataFrame, payload_fields: Sequence[str] = ()
) -> DataFrame:
    """Add the stable repository id and the name returned by the API, split full names and sort topics.

    No rows are dropped. ``topics`` becomes an order-independent string, and the original array is kept as
    ``topic_list``. ``state`` holds the tracked attributes in one struct, which is cheaper to carry and compare.
    Additional ``payload_fields`` are parsed in the same pass and added to the ``payload`` struct as strings.
    """
    staged = _with_payload(observations_df, payload_fields).withColumnRenamed(
        "id", "observation_id"
    )
    staged = staged.withColumns(
        {
            REPO_ID_COL: as_integer("payload.id"),
            "api_full_name": F.expr("payload.full_name"),
            "repo_owner": owner_of("repo_full_name"),
            "repo_name": name_of("repo_full_name"),
            "api_repo_owner": owner_of("payload.full_name"),
            "topic_list": F.expr("topics"),
            "topics": sorted_list_text("topics"),
        }
    )
    return staged.selectExpr("*", f"struct({', '.join(STATE_COLUMNS)}) AS state")


def stage_runs(runs: DataFrame) -> DataFrame:
    """Add each run's UTC start date and flag runs that never finished or had failed or skipped repositories."""
    return runs.withColumns(
        {
            "run_date": utc_date("started_at"),
            "is_incomplete": F.expr("finished_at IS NULL"),
            "is_partial": F.expr("repos_failed > 0 OR repos_skipped > 0"),
        }
    )


def repo_days(staged: DataFrame) -> DataFrame:
    """Deduplicate to one full observation row per repository id and day. All history is built from this result.

    Repositories are keyed by id, so history is preserved across renames. Observations without an id are dropped.
    """
    return first_per_key(
        staged.filter(f"{REPO_ID_COL} IS NOT NULL"),
        [REPO_ID_COL, DATE_COL],
        TIE_BREAK_COLUMNS,
    )


class SiftedDays(NamedTuple):
    """Staged observations split for deduplication.

    ``doubtful`` holds the few rows with a null id or a possible duplicate. ``alone`` holds rows known to be unique by
    id and day.
    """

    doubtful: DataFrame
    alone: DataFrame

    @property
    def days(self) -> DataFrame:
        """Return :func:`repo_days` for both parts, sorting and shuffling only the ``doubtful`` rows."""
        return self.alone.unionByName(repo_days(self.doubtful))


def split_dedup_candidates(staged: DataFrame) -> SiftedDays:
    """Split out rows with a null id or a possible duplicate using only their keys. ``staged`` should be materialized."""
    with_id_df = staged.filter(f"{REPO_ID_COL} IS NOT NULL")
    counts_df = (
        find_duplicate_candidates(with_id_df, [REPO_ID_COL, DATE_COL], along=DATE_COL)
        .groupBy(REPO_ID_COL, DATE_COL)
        .count()
    )
    duplicate_keys_df = materialize(
        counts_df.filter("count > 1").drop("count"), "shared_days"
    )
    candidates_df, unique_df = split_by_bloom_filter(
        with_id_df, duplicate_keys_df, [REPO_ID_COL, DATE_COL]
    )
    return SiftedDays(
        materialize(
            candidates_df.unionByName(staged.filter(f"{REPO_ID_COL} IS NULL")),
            "doubtful",
        ),
        unique_df,
    )


def get_latest_repo_days(staged: DataFrame) -> DataFrame:
    """Return the latest :func:`repo_days` row for each repository without computing the earlier rows."""
    return first_per_key(
        staged.filter(f"{REPO_ID_COL} IS NOT NULL"),
        [REPO_ID_COL],
        [F.desc(DATE_COL), *TIE_BREAK_COLUMNS],
    )


def with_dedup_status(staged: DataFrame) -> DataFrame:
    """Annotate every observation with its :func:`repo_days` deduplication outcome.

    ``set_aside_reason`` is null for retained observations, otherwise ``missing_repo_id`` or ``shared_repo_id``.
    ``names_seen`` counts observations per id and day. ``staged`` is read several times and should be materialized.
    """
    duplicate_keys_df = (
        staged.filter(f"{REPO_ID_COL} IS NOT NULL")
        .groupBy(REPO_ID_COL, DATE_COL)
        .agg(
            F.expr("count(*) AS names_seen"),
            F.min_by("observation_id", F.struct(*TIE_BREAK_COLUMNS)).alias("chosen_id"),
        )
        .filter("names_seen > 1")
    )
    return salted_join(
        staged, duplicate_keys_df, [REPO_ID_COL, DATE_COL], spread_by="observation_id"
    ).selectExpr(
        "* EXCEPT (names_seen)",
        "coalesce(names_seen, 1) AS names_seen",
        f"""CASE WHEN {REPO_ID_COL} IS NULL THEN 'missing_repo_id'
                 WHEN observation_id != chosen_id THEN 'shared_repo_id' END AS set_aside_reason""",
    )


def set_aside_observations(choices: DataFrame) -> DataFrame:
    """Return the observations :func:`with_dedup_status` marks as excluded, so dropped rows can be audited."""
    return choices.filter("set_aside_reason IS NOT NULL").selectExpr(
        "observation_id",
        "repo_full_name",
        DATE_COL,
        REPO_ID_COL,
        "set_aside_reason AS reason",
        "chosen_id AS chosen_observation_id",
    )


def state_fingerprints(staged: DataFrame) -> DataFrame:
    """Return each observation's ``state_hash``, with the row count and first observation id for that hash."""
    hashed_df = materialize(
        staged.select(
            "observation_id", fingerprint(*STATE_COLUMNS).alias("state_hash")
        ),
        "fingerprints",
    )
    hash_stats_df = hashed_df.groupBy("state_hash").agg(
        F.expr("count(*) AS same_state_rows"),
        F.expr("min(observation_id) AS first_observation_id"),
    )
    return salted_join(
        hashed_df, hash_stats_df, ["state_hash"], spread_by="observation_id"
    ).select("observation_id", "state_hash", "same_state_rows", "first_observation_id")
