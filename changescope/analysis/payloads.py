"""Schema drift detection and field backfills from raw API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import week_start
from changescope.functions.json import as_flag, as_integer, nested_id
from changescope.operators.payloads import build_string_struct_type, with_json_object
from changescope.sources.scratch import materialize
from changescope.vocabulary import DATE_COL


def detect_key_drift(log: DataFrame) -> DataFrame:
    """Count payloads per week and top-level key, and flag keys that appeared or vanished that week."""
    # Payloads have few distinct key sets, so aggregate by key set before exploding the keys.
    key_set_counts = materialize(
        with_json_object(log, "raw_repo_payload", "map<string, string>", "payload")
        .filter("payload IS NOT NULL")
        .groupBy(
            week_start(DATE_COL).alias("week_start"),
            F.expr("map_keys(payload) AS keys"),
            F.expr(
                "transform(filter(map_entries(payload), item -> item.value IS NULL), item -> item.key) AS nulls"
            ),
        )
        .agg(F.expr("count(*) AS payloads")),
        "payload_shapes",
    )
    key_counts = (
        key_set_counts.selectExpr(
            "week_start",
            "payloads",
            "nulls",
            "explode(array_distinct(keys)) AS payload_key",
        )
        .groupBy("week_start", "payload_key")
        .agg(
            F.expr("sum(payloads) AS with_key"),
            F.expr(
                "sum(if(array_contains(nulls, payload_key), payloads, 0)) AS with_null"
            ),
        )
    )
    # The collected list stays small: one entry per calendar week.
    weekly_totals = (
        key_set_counts.groupBy("week_start")
        .agg(F.expr("sum(payloads) AS payloads"))
        .agg(F.collect_list(F.struct("*")))
    )
    return (
        key_counts.select("payload_key")
        .distinct()
        .withColumn("weeks", weekly_totals.scalar())
        .selectExpr("payload_key", "inline(weeks)")
        .join(key_counts, ["week_start", "payload_key"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE sign(with_key) - sign(lag(with_key) OVER (PARTITION BY payload_key ORDER BY week_start))
                    WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' END AS drift""",
        )
    )


def with_recovered_fields(log: DataFrame) -> DataFrame:
    """Backfill null ``subscribers`` and extract additional fields from each row's raw payload.

    ``was_filled`` flags rows whose subscriber count was backfilled in this run or an earlier one.
    """
    payload_schema = build_string_struct_type(
        ["subscribers_count", "has_wiki", "has_discussions", "owner", "parent"]
    )
    payload_subscribers = as_integer("payload.subscribers_count", "int")
    previously_filled = (
        F.col("was_filled") if "was_filled" in log.columns else F.lit(False)
    )
    return (
        with_json_object(log, "raw_repo_payload", payload_schema, "payload")
        .withColumns(
            {
                "subscribers": F.coalesce("subscribers", payload_subscribers),
                "was_filled": previously_filled
                | (F.col("subscribers").isNull() & payload_subscribers.isNotNull()),
                "has_wiki": as_flag("payload.has_wiki"),
                "has_discussions": as_flag("payload.has_discussions"),
                "owner_id": nested_id("payload.owner"),
                "parent_repo_id": nested_id("payload.parent"),
            }
        )
        .drop("payload", "payload_is_readable")
    )
