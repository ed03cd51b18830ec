"""Streaming jobs over the observation log: current repository state and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changescope.functions.dates import date_literal
from changescope.operators.history import HistorySpec, attribute_changes, state_history
from changescope.operators.keyed import union_all
from changescope.operators.timeseries import with_staleness
from changescope.plans.daily import with_activity_signals
from changescope.plans.events import (
    ATTRIBUTE_CHANGE_TYPES,
    EVENT_KEY,
    detect_spike_events,
    detect_stale_events,
)
from changescope.plans.staging import (
    NEWEST_FIRST,
    TIE_BREAK_COLUMNS,
    repo_days,
    split_dedup_candidates,
    stage_observations,
)
from changescope.settings import DEFAULTS, Settings
from changescope.sources.files import HadoopFiles
from changescope.sources.inputs import read_table
from changescope.sources.schemas import TableSchema
from changescope.sources.scratch import materialize_compact
from changescope.sources.tables import KeyedTable, stored_hash_bucket
from changescope.streaming.batches import Ledger, for_each_batch
from changescope.vocabulary import BASE_MATERIALITY, DATE_COL, REPO_ID_COL

CURRENT_STATE = TableSchema(
    "current_state",
    """
    github_repo_id bigint NOT NULL, repo_full_name string NOT NULL, api_full_name string, category string,
    license_spdx string, is_archived boolean, stars int, latest_release_tag string, is_stale boolean NOT NULL,
    first_observed_date date NOT NULL, last_observed_date date NOT NULL, days_tracked bigint NOT NULL
    """,
)
CRITICAL_ALERTS = TableSchema(
    "critical_alerts",
    """
    github_repo_id bigint NOT NULL, detected_at date NOT NULL, change_type string NOT NULL,
    before_value string, after_value string
    """,
)
ACTIVITY_ALERTS = TableSchema(
    "activity_alerts",
    """
    github_repo_id bigint NOT NULL, detected_at date NOT NULL, change_type string NOT NULL,
    repo_full_name string NOT NULL, before_value string, after_value string
    """,
)
LATE_OBSERVATIONS = TableSchema(
    "late_observations",
    """
    observation_id bigint NOT NULL, github_repo_id bigint NOT NULL, repo_full_name string NOT NULL,
    observed_date date NOT NULL, known_through date NOT NULL, reason string NOT NULL
    """,
)

_CRITICAL_ATTRIBUTES = {
    name: ATTRIBUTE_CHANGE_TYPES[name]
    for name in ("api_full_name", "license_spdx", "is_archived")
}
_CRITICAL_TYPES = [
    change_type
    for change_type, level in BASE_MATERIALITY.items()
    if level == "critical"
]


def _stage_stream(observations: DataFrame, *columns: str) -> DataFrame:
    """Stage the stream and select its keys, tie-breakers and ``columns``.

    Columns are pruned here because Spark reads every column of a micro-batch.
    """
    return stage_observations(observations).select(
        REPO_ID_COL, DATE_COL, *TIE_BREAK_COLUMNS, *columns
    )


def _deduplicate_batch(staged: DataFrame) -> DataFrame:
    """Deduplicate a batch like :func:`repo_days`, shuffling only the observations that share a repository-day."""
    return split_dedup_candidates(materialize_compact(staged, "staged")).days


def current_state(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
) -> KeyedTable:
    """Return the table that :func:`track_current_state` maintains in ``output_dir``."""
    return KeyedTable(
        spark, f"{output_dir}/table", CURRENT_STATE, [REPO_ID_COL], settings.buckets
    )


def track_current_state(
    observations: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each repository's latest state. A late-arriving older observation only adds to its observed dates.

    Spark's state store holds one entry per repository: its latest row and its set of observed dates.
    """
    table = current_state(observations.sparkSession, output_dir, settings)
    state_struct = f"""struct(repo_full_name, api_full_name, category, license_spdx, is_archived, stars,
                        latest_release_tag, repo_pushed_at, {DATE_COL} AS last_observed_date)"""
    states = (
        stage_observations(observations)
        .filter(f"{REPO_ID_COL} IS NOT NULL")
        .groupBy(REPO_ID_COL)
        .agg(
            F.expr(f"min_by({state_struct}, {NEWEST_FIRST}) AS newest"),
            F.collect_set(DATE_COL).alias("days"),
        )
        .selectExpr(
            REPO_ID_COL,
            "newest.*",
            "array_min(days) AS first_observed_date",
            "bigint(size(days)) AS days_tracked",
        )
    )
    flagged = with_staleness(
        states,
        "last_observed_date",
        "repo_pushed_at",
        settings.stale_after_days,
        "idle_days",
    )
    table.prepare()
    return for_each_batch(
        flagged.fillna({"is_stale": False}),
        lambda batch_df, _: table.upsert(batch_df),
        output_dir,
        trigger_interval,
        output_mode="update",
    )


def critical_alerts(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
) -> KeyedTable:
    """Return the table that :func:`watch_critical_changes` maintains in ``output_dir``."""
    return KeyedTable(
        spark, f"{output_dir}/table", CRITICAL_ALERTS, EVENT_KEY, settings.buckets
    )


def watch_critical_changes(
    observations: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for archiving, licence changes and renames.

    Late-arriving data may change an alert's date or values, or retract it.
    """
    alerts_table = critical_alerts(observations.sparkSession, output_dir, settings)

    def detect_critical_changes(facts: DataFrame) -> DataFrame:
        # A batch records one row per repository and day, so there is no key skew, and all windows reuse one shuffle.
        history = state_history(
            repo_days(facts.repartition(REPO_ID_COL)),
            HistorySpec(REPO_ID_COL, DATE_COL, list(_CRITICAL_ATTRIBUTES)),
        )
        changes = attribute_changes(history, REPO_ID_COL, _CRITICAL_ATTRIBUTES)
        return changes.filter(
            F.col("change_type").isin(_CRITICAL_TYPES)
        ).withColumnRenamed("valid_from", "detected_at")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ledger = Ledger(
            _deduplicate_batch(batch_df), [REPO_ID_COL], alerts_table.bucket, output_dir
        )
        ledger.add(ledger.arrived)
        alert_versions = alerts_table.read(ledger.buckets), detect_critical_changes(
            ledger.candidates()
        )
        alerts_table.replace_rows(
            *(
                alerts.join(ledger.groups, REPO_ID_COL, "left_semi")
                for alerts in alert_versions
            )
        )

    alerts_table.prepare()
    return for_each_batch(
        _stage_stream(observations, *_CRITICAL_ATTRIBUTES),
        process_batch,
        output_dir,
        trigger_interval,
    )


def activity_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts that :func:`watch_activity` appended in ``output_dir``, with their originating ``batch_id``."""
    return read_table(
        spark, f"{output_dir}/table", ACTIVITY_ALERTS.plus("batch_id bigint")
    )


def late_observations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the late observations that :func:`watch_activity` quarantined in ``output_dir``, with their ``batch_id``."""
    return read_table(
        spark, f"{output_dir}/set_aside", LATE_OBSERVATIONS.plus("batch_id bigint")
    )


def _quarantine_late_days(
    batch_df: DataFrame, state_df: DataFrame, path: str
) -> DataFrame:
    """Write rows no newer than their repository's latest date in ``state_df`` to ``path`` and return the rest."""
    latest_dates = materialize_compact(
        state_df.groupBy(REPO_ID_COL).agg(F.max(DATE_COL).alias("known_through")),
        "ends",
    )
    late_candidates = batch_df.filter(
        F.col(DATE_COL)
        <= date_literal(latest_dates.agg(F.max("known_through")).first()[0])
    )
    late_df = late_candidates.join(latest_dates, REPO_ID_COL).filter(
        f"{DATE_COL} <= known_through"
    )
    late_df = late_df.withColumn("reason", F.lit("not_newer_than_state"))
    LATE_OBSERVATIONS.conform(late_df).write.mode("overwrite").parquet(path)
    late_df = read_table(batch_df.sparkSession, path, LATE_OBSERVATIONS)
    return (
        batch_df
        if late_df.isEmpty()
        else batch_df.join(late_df, [REPO_ID_COL, DATE_COL], "left_anti")
    )


def watch_activity(
    observations: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append star-spike and went-stale alerts as complete dates arrive in ascending order. Alerts are immutable.

    The state holds each repository's last ``baseline_days + 1`` observations: enough to fill both windows, check
    their minimum history requirement and derive the previous flags. Each batch appends its daily rows and sorts only
    the affected repositories; older rows are evicted during bucket compaction. An observation that is not newer than
    its repository's state could only revise an immutable alert, so it is quarantined as ``not_newer_than_state``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must not read rows written by its first attempt.
        is_prior_batch = F.col("batch_id") < batch_id

        def prune_state(df: DataFrame) -> DataFrame:
            ranked = df.filter(is_prior_batch).repartition(REPO_ID_COL).distinct()
            ranked = ranked.selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY {REPO_ID_COL} ORDER BY {DATE_COL} DESC) AS age",
            )
            return ranked.filter(F.col("age") <= settings.baseline_days + 1).drop("age")

        deduped_df = _deduplicate_batch(batch_df)
        ledger = Ledger(
            deduped_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            [REPO_ID_COL],
            bucket,
            output_dir,
            prune_state,
        )
        state_df = ledger.candidates().filter(is_prior_batch)
        on_time_df = _quarantine_late_days(
            ledger.arrived, state_df, f"{output_dir}/set_aside/batch_id={batch_id}"
        )
        daily_df = (
            on_time_df.drop("bucket")
            .unionByName(state_df)
            .repartition(REPO_ID_COL)
            .distinct()
        )
        flagged = with_activity_signals(daily_df, settings).filter(
            ~is_prior_batch & F.expr("goes_stale OR starts_spike")
        )
        flagged = materialize_compact(flagged, "flagged")
        alerts = union_all(
            map(
                ACTIVITY_ALERTS.conform,
                [detect_stale_events(flagged, settings), detect_spike_events(flagged)],
            )
        )
        alerts.write.mode("overwrite").parquet(
            f"{output_dir}/table/batch_id={batch_id}"
        )
        ledger.add(on_time_df)

    bucket = stored_hash_bucket(
        observations.sparkSession, f"{output_dir}/ledger", REPO_ID_COL, settings.buckets
    )
    for table in ("table", "set_aside"):
        HadoopFiles(observations.sparkSession).make_folder(f"{output_dir}/{table}")
    return for_each_batch(
        _stage_stream(observations, "stars", "repo_pushed_at"),
        process_batch,
        output_dir,
        trigger_interval,
    )
