"""Streaming jobs over fetch outcomes: hourly collection health metrics and missing payload detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changescope.functions.dates import utc_date, utc_hour
from changescope.settings import DEFAULTS, Settings
from changescope.sources.schemas import TableSchema
from changescope.sources.tables import KeyedTable
from changescope.streaming.batches import for_each_batch, record_facts

FETCH_HOURS = TableSchema(
    "fetch_hours",
    """
    window_start timestamp NOT NULL, run_count bigint NOT NULL, ok_fetches bigint NOT NULL,
    not_found_fetches bigint NOT NULL, failed_fetches bigint NOT NULL, skipped_fetches bigint NOT NULL,
    lowest_remaining int, below_floor boolean NOT NULL
    """,
)
DELIVERIES = TableSchema(
    "deliveries",
    """
    run_id bigint NOT NULL, repo_full_name string NOT NULL, status string NOT NULL, payloads bigint NOT NULL,
    last_landing_id bigint
    """,
)

_STATUSES = ("ok", "not_found", "failed", "skipped")
_FETCH_KEY = ["run_id", "repo_full_name"]


def fetch_hours(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that :func:`monitor_fetches` maintains in ``output_dir``.

    The table is bucketed by week, so updates to recent hours do not rewrite older weeks.
    """
    week_bucket = (F.unix_date(utc_date("window_start")) / 7).cast("int")
    return KeyedTable(
        spark, f"{output_dir}/table", FETCH_HOURS, ["window_start"], week_bucket
    )


def monitor_fetches(
    outcomes: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the run count, distinct fetch counts by status and minimum remaining request budget per UTC hour."""
    hourly_table = fetch_hours(outcomes.sparkSession, output_dir)

    def deduplicate_fetches(attempts: DataFrame) -> DataFrame:
        return attempts.groupBy("window_start", "run_id", "repo", "status").agg(
            F.expr("min(remaining) AS remaining")
        )

    def aggregate_by_hour(fetches: DataFrame) -> DataFrame:
        return (
            deduplicate_fetches(fetches)
            .groupBy("window_start")
            .agg(
                F.expr("count(DISTINCT run_id) AS run_count"),
                *(
                    F.expr(f"count_if(status = '{status}') AS {status}_fetches")
                    for status in _STATUSES
                ),
                F.expr("min(remaining) AS lowest_remaining"),
                F.expr(
                    f"(min(remaining) < {settings.budget_floor}) IS TRUE AS below_floor"
                ),
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fetches = deduplicate_fetches(
            batch_df.withColumn("window_start", utc_hour("started_at"))
        )
        affected_keys, buckets, facts = record_facts(
            fetches, hourly_table.keys, hourly_table.bucket, output_dir
        )
        hourly_table.replace_groups(affected_keys, buckets, aggregate_by_hour(facts))

    hourly_table.prepare()
    return for_each_batch(outcomes, process_batch, output_dir, trigger_interval)


def deliveries(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that :func:`audit_deliveries` maintains in ``output_dir``.

    The table is bucketed by run ID range, so a batch of recent runs touches few buckets.
    """
    return KeyedTable(
        spark,
        f"{output_dir}/table",
        DELIVERIES,
        _FETCH_KEY,
        F.expr("int(pmod(run_id div 1024, 256))"),
    )


def audit_deliveries(
    outcomes: DataFrame,
    landed: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Reconcile successful fetches with landed payloads, regardless of arrival order or delay.

    A stream-stream outer join would need a watermark after which one side counts as missing. The streams are unioned
    instead, and each key's status is recomputed whenever either side arrives.
    """
    audit_table = deliveries(outcomes.sparkSession, output_dir)
    # A null landing_id marks the row as a successful fetch.
    successful_fetches = outcomes.filter("status = 'ok'").selectExpr(
        "run_id", "repo AS repo_full_name", "bigint(NULL) AS landing_id"
    )
    payloads = landed.dropna(subset=_FETCH_KEY).select(*_FETCH_KEY, "landing_id")

    def compute_delivery_status(facts: DataFrame) -> DataFrame:
        return (
            facts.distinct()
            .groupBy(*_FETCH_KEY)
            .agg(
                F.expr(
                    """CASE count(landing_id) WHEN 0 THEN 'payload_missing' WHEN count(*) THEN 'outcome_missing'
                            ELSE 'delivered' END AS status"""
                ),
                F.expr("count(landing_id) AS payloads"),
                F.expr("max(landing_id) AS last_landing_id"),
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_keys, buckets, facts = record_facts(
            batch_df.distinct(), _FETCH_KEY, audit_table.bucket, output_dir
        )
        audit_table.replace_groups(
            affected_keys, buckets, compute_delivery_status(facts)
        )

    audit_table.prepare()
    return for_each_batch(
        successful_fetches.unionByName(payloads),
        process_batch,
        output_dir,
        trigger_interval,
    )
