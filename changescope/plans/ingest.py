"""Transform landed API responses and fetch outcomes into observation log and run log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import utc_date
from changescope.functions.json import as_flag, as_integer, as_timestamp
from changescope.operators.keyed import first_per_key, latest_per_key, union_all
from changescope.operators.payloads import build_string_struct_type, with_json_object
from changescope.operators.sieve import bloom_filter_join, split_by_bloom_filter
from changescope.operators.skew import salted_join
from changescope.sources.schemas import (
    IDENTIFIED_LOG,
    OBSERVATIONS,
    QUARANTINE,
    RUNS,
    STORED_LOG,
)
from changescope.vocabulary import DATE_COL

LOG_KEY = ["repo_full_name", DATE_COL]

# Mappings from observation column to payload field, grouped by target type.
_COUNTER_FIELDS = {
    "stars": "stargazers_count",
    "forks": "forks_count",
    "open_issues": "open_issues_count",
    "subscribers": "subscribers_count",
    "size_kb": "size",
}
_BOOLEAN_FIELDS = {
    "is_archived": "archived",
    "is_disabled": "disabled",
    "is_fork": "fork",
}
_TIMESTAMP_FIELDS = {
    "repo_created_at": "created_at",
    "repo_pushed_at": "pushed_at",
    "repo_updated_at": "updated_at",
}
_STRING_FIELDS = {
    "default_branch": "default_branch",
    "description": "description",
    "homepage": "homepage",
    "primary_language": "language",
}
_REPO_FIELDS = build_string_struct_type(
    [
        "id",
        "full_name",
        "license",
        "topics",
        *(
            _COUNTER_FIELDS | _BOOLEAN_FIELDS | _TIMESTAMP_FIELDS | _STRING_FIELDS
        ).values(),
    ]
)
_RELEASE_FIELDS = build_string_struct_type(
    ["tag_name", "name", "published_at", "prerelease", "body"]
)


def with_watchlist_attributes(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Left join ``category`` and ``priority`` from the normalised watchlist on the repository name."""
    attributes = watchlist.select("repo_full_name", "category", "priority")
    # Payloads are wide and expensive to parse, so hot keys are salted into small shards.
    return salted_join(
        payloads,
        attributes,
        ["repo_full_name"],
        spread_by="landing_id",
        rows_per_shard=2_000,
    )


def validate_payloads(
    payloads: DataFrame,
    watchlist: DataFrame,
    original_attributes: DataFrame | None = None,
) -> DataFrame:
    """Parse each payload and validate it against the normalised watchlist.

    ``reason`` holds the rejection reason and is null for valid payloads. Duplicate deliveries are retained;
    downstream steps deduplicate them as part of their own grouping. For landing ids in ``original_attributes``,
    its category and priority override the watchlist's.
    """
    df = with_watchlist_attributes(payloads, watchlist)
    if original_attributes is not None:
        overrides = original_attributes.selectExpr(
            "landing_id", "struct(category, priority) AS first"
        )
        override_exprs = {
            name: F.expr(f"if(first IS NULL, {name}, first.{name})")
            for name in ("category", "priority")
        }
        df = (
            df.join(overrides, "landing_id", "left")
            .withColumns(override_exprs)
            .drop("first")
        )
    df = with_json_object(df, "repo_json", _REPO_FIELDS, "repo")
    df = with_json_object(df, "release_json", _RELEASE_FIELDS, "release")
    reason = (
        F.when(
            F.expr(
                "repo_full_name IS NULL OR observed_at IS NULL OR collector_version IS NULL"
            ),
            "missing_field",
        )
        .when(F.expr("category IS NULL"), "not_watched")
        .when(as_integer("repo.id").isNull(), "bad_repo_json")
        .when(F.expr("NOT release_is_readable"), "bad_release_json")
    )
    return df.withColumn("reason", reason)


def get_quarantined_payloads(validated: DataFrame) -> DataFrame:
    """Return the invalid landing records, deduplicated, with their full payloads and rejection reasons."""
    return (
        validated.filter("reason IS NOT NULL")
        .selectExpr(*QUARANTINE.columns)
        .distinct()
    )


def extract_valid_observations(validated: DataFrame) -> DataFrame:
    """Convert each valid payload to a typed observation with ``landing_id`` and ``api_full_name`` but no ``id`` yet.

    The log stores the requested repository name; the name returned by the API remains in the payload.
    """
    columns = {
        DATE_COL: utc_date("observed_at"),
        **{
            column: as_integer(f"repo.{field}", "int")
            for column, field in _COUNTER_FIELDS.items()
        },
        **{
            column: as_flag(f"repo.{field}")
            for column, field in _BOOLEAN_FIELDS.items()
        },
        **{
            column: as_timestamp(f"repo.{field}")
            for column, field in _TIMESTAMP_FIELDS.items()
        },
        **{column: F.expr(f"repo.{field}") for column, field in _STRING_FIELDS.items()},
        "license_spdx": F.expr("get_json_object(repo.license, '$.spdx_id')"),
        "topics": F.expr("coalesce(from_json(repo.topics, 'array<string>'), array())"),
        "latest_release_tag": F.expr("release.tag_name"),
        "latest_release_name": F.expr("release.name"),
        "latest_release_published_at": as_timestamp("release.published_at"),
        "latest_release_is_prerelease": as_flag("release.prerelease"),
        "latest_release_body": F.expr("nullif(release.body, '')"),
        "latest_release_body_sha256": F.expr("sha2(nullif(release.body, ''), 256)"),
        "raw_repo_payload": F.expr("repo_json"),
        # A JSON object is non-empty if and only if it contains a double quote.
        "raw_release_payload": F.expr(
            """if(contains(release_json, '"'), release_json, NULL)"""
        ),
    }
    return (
        validated.filter("reason IS NULL")
        .withColumns(columns)
        .selectExpr(
            "landing_id", *OBSERVATIONS.columns[1:], "repo.full_name AS api_full_name"
        )
    )


def flatten_payloads(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``landing_id`` and return one observation per valid payload."""
    deduplicated = first_per_key(payloads, ["landing_id"], ["run_id"])
    return extract_valid_observations(validate_payloads(deduplicated, watchlist)).drop(
        "api_full_name"
    )


def get_latest_writes(validated: DataFrame) -> DataFrame:
    """Return the last-written observation for each repository name and date, regardless of observation time."""
    return latest_per_key(
        extract_valid_observations(validated).drop("api_full_name"),
        LOG_KEY,
        ["landing_id"],
    )


def get_max_id(log: DataFrame) -> int:
    """Return the highest row id in the log, or 0 if it is empty."""
    return log.agg(F.expr("coalesce(max(id), 0)")).first()[0]


def with_sequential_ids(batch: DataFrame, above: int) -> DataFrame:
    """Assign consecutive ids from ``above + 1`` to a file-backed batch, ordered by file name and row index.

    The rows are not shuffled. Only per-file row counts are accumulated into offsets and broadcast.
    """
    indexed = batch.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
    )
    file_offsets = (
        indexed.groupBy("file")
        .count()
        .selectExpr("file", "sum(count) OVER (ORDER BY file) - count AS start")
    )
    numbered = indexed.join(F.broadcast(file_offsets), "file").withColumn(
        "id", F.expr("start + place + 1") + above
    )
    return numbered.drop("file", "start", "place")


def drop_superseded(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Drop batch rows superseded by a higher ``landing_id``, leaving those that :func:`merge_observations` accepts."""
    if "landing_id" not in log.columns:
        return batch
    existing = log.filter("landing_id IS NOT NULL").selectExpr(
        *LOG_KEY, "landing_id AS written_by"
    )
    return (
        batch.join(existing, LOG_KEY, "left")
        .filter("(written_by > landing_id) IS NOT TRUE")
        .drop("written_by")
    )


def get_accepted_writes(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch rows that :func:`merge_observations` upserts, with their final ids. No stored payload is read."""
    existing = (
        bloom_filter_join(log, batch.select(*LOG_KEY), LOG_KEY, "left_semi")
        .groupBy(*LOG_KEY)
        .agg(
            F.expr("min(id) AS stored_id"), F.expr("max(landing_id) AS stored_landing")
        )
    )
    return (
        batch.join(existing, LOG_KEY, "left")
        .filter("stored_landing IS NULL OR stored_landing <= landing_id")
        .withColumn("id", F.coalesce("stored_id", "id"))
        .selectExpr(*STORED_LOG.columns)
    )


def merge_observations(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the log. The batch must have new ids and one row per repository name and date.

    A batch row fully replaces the existing row for its key and inherits its id, unless that row has a higher
    ``landing_id``. This makes the merge idempotent and independent of batch order. Retained rows keep their
    ``api_identity``, if the log has that column. Existing rows are shuffled only if the batch may replace them.
    """
    log = (
        IDENTIFIED_LOG.conform(log)
        if "api_identity" in log.columns
        else STORED_LOG.conform(log)
    )
    incoming_keys = batch.selectExpr(*LOG_KEY, "landing_id AS arriving")
    candidates, unmatched = split_by_bloom_filter(log, incoming_keys, LOG_KEY)
    retained = candidates.join(incoming_keys, LOG_KEY, "left").filter(
        "arriving IS NULL OR landing_id > arriving"
    )
    return union_all(
        [get_accepted_writes(log, batch), retained.drop("arriving"), unmatched]
    )


def classify_replay_outcomes(revalidated: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each replayed landing record as ``held``, ``loaded`` or ``superseded`` by a later record.

    Rows in ``revalidated`` have a ``reason`` if they are still invalid. For valid records, the ``logged`` struct holds
    the current log row for the same repository name and date.
    """
    existing = log.filter("landing_id IS NOT NULL").selectExpr(
        *LOG_KEY, "struct(*) AS logged"
    )
    with_date = revalidated.withColumn(
        DATE_COL, F.when(F.col("reason").isNull(), utc_date("observed_at"))
    )
    return salted_join(with_date, existing, LOG_KEY, spread_by="landing_id").selectExpr(
        "landing_id",
        "repo_full_name",
        "old_reason",
        "reason AS new_reason",
        """CASE WHEN reason IS NOT NULL THEN 'held'
                WHEN logged.landing_id = landing_id THEN 'loaded' ELSE 'superseded' END AS outcome""",
        "logged",
    )


def summarize_runs(outcomes: DataFrame) -> DataFrame:
    """Aggregate fetch outcomes into one run log row per run.

    Each repository counts once regardless of retries: as succeeded if any attempt succeeded, as skipped if all were
    skipped, and otherwise as failed. Collectors skip only when out of request quota, so any skip sets ``rate_limit_hit``.
    """
    per_repo = outcomes.groupBy("run_id", "repo").agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(finished_at) AS finished_at"),
        F.expr("min(collector_version) AS collector_version"),
        F.expr("min(remaining) AS remaining"),
        F.expr("bool_or(status = 'ok') AS succeeded"),
        F.expr("bool_and(status = 'skipped') AS always_skipped"),
        F.expr("bool_or(status = 'skipped') AS ever_skipped"),
    )
    runs = per_repo.groupBy("run_id").agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(finished_at) AS finished_at"),
        F.expr("min(collector_version) AS collector_version"),
        F.expr("int(count(*)) AS repos_attempted"),
        F.expr("int(count_if(succeeded)) AS repos_succeeded"),
        F.expr("int(count_if(NOT succeeded AND NOT always_skipped)) AS repos_failed"),
        F.expr("int(count_if(always_skipped)) AS repos_skipped"),
        F.expr("bool_or(ever_skipped) AS rate_limit_hit"),
        F.expr("min(remaining) AS rate_limit_remaining"),
    )
    return RUNS.conform(runs)


def verify_watchlist(
    watchlist: DataFrame, payloads: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Classify each name in the normalised watchlist as ``ok``, ``redirected``, ``not_found`` or ``unverified``."""
    observations = extract_valid_observations(validate_payloads(payloads, watchlist))
    latest_observations = latest_per_key(
        observations, ["repo_full_name"], ["observed_at", "landing_id"]
    ).select(
        "repo_full_name", "landing_id", "api_full_name", "stars", "latest_release_tag"
    )
    attempts = outcomes.groupBy(F.expr("repo AS repo_full_name")).agg(
        F.expr("max(started_at) FILTER (WHERE status = 'not_found') AS last_miss"),
        F.expr("max(started_at) FILTER (WHERE status = 'ok') AS last_success"),
    )
    return (
        watchlist.join(latest_observations, "repo_full_name", "left")
        .join(attempts, "repo_full_name", "left")
        .selectExpr(
            "repo_full_name",
            "category",
            """CASE WHEN coalesce(last_miss > last_success, last_miss IS NOT NULL) THEN 'not_found'
                    WHEN landing_id IS NULL THEN 'unverified'
                    WHEN api_full_name != repo_full_name THEN 'redirected'
                    ELSE 'ok' END AS verdict""",
            "api_full_name",
            "stars",
            "latest_release_tag",
        )
    )


def get_pending_fetches(
    watchlist: DataFrame, outcomes: DataFrame, payloads: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the watchlist entries still missing for the latest collection date, with the reason for each.

    An entry is complete if it has a log row or a valid payload for that date, or if it was not found, since
    retrying would not help.
    """
    latest_date = outcomes.agg(utc_date(F.max("started_at"))).first()[0]
    collection_date = F.lit(latest_date).cast("date")
    valid_payloads = validate_payloads(
        payloads.filter(utc_date("observed_at") == collection_date), watchlist
    ).filter("reason IS NULL")
    completed = union_all(
        df.select("repo_full_name")
        for df in (log.filter(F.col(DATE_COL) == collection_date), valid_payloads)
    ).distinct()
    attempts = (
        outcomes.filter(utc_date("started_at") == collection_date)
        .groupBy(F.expr("repo AS repo_full_name"))
        .agg(
            F.expr("bool_or(status = 'not_found') AS not_found"),
            F.expr("bool_or(status = 'ok') AS succeeded"),
            F.expr("bool_or(status != 'skipped') AS requested"),
        )
    )
    return (
        watchlist.join(completed, "repo_full_name", "left_anti")
        .join(attempts, "repo_full_name", "left")
        .withColumn("collection_date", collection_date)
        .filter("collection_date IS NOT NULL AND not_found IS NOT TRUE")
        .selectExpr(
            "repo_full_name",
            "collection_date",
            "entry_no",
            "category",
            "priority",
            "notes",
            """CASE WHEN succeeded THEN 'payload_lost' WHEN requested THEN 'failed'
                    WHEN NOT requested THEN 'skipped' ELSE 'not_reached' END AS pending_reason""",
        )
    )
