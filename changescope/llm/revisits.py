"""Resolve "not modified" revisit records in a web archive to their original content.

A crawler that receives 304 Not Modified stores a revisit record without a payload. Its content is that of the latest
preceding full response for the same URL, provided both describe the same version of the resource.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changescope.llm.urls import canonical_url
from changescope.llm.warc import header
from changescope.operators.sieve import apply_bloom_filter
from changescope.sources.scratch import materialize

# Headers that describe the stored payload, which a 304 response must not update (RFC 9111, section 3.2).
_CONTENT_FIELDS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Hop-by-hop headers, which apply to a single connection.
_CONNECTION_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Composite key that identifies a response even when record ids are missing or duplicated.
_RESPONSE_EXPR = "struct(captured_at, record_id, xxhash64(url, http_headers, payload_digest, payload) AS content_hash)"


def as_of_join(events_df: DataFrame, slice_seconds: int) -> DataFrame:
    """Run an as-of self-join on ``(key, at, value)`` rows, treating rows with a null value as lookups.

    Returns each lookup ``(key, at)`` once, with the maximum preceding ``value``; values must sort chronologically. No
    task processes a key's full history: rows are aggregated to one per timestamp, each time slice is sorted
    independently, and only one row per slice is used to carry the latest value forward to later slices.
    """

    def max_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.max("value").over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    instants_df = events_df.groupBy("key", "at").agg(
        F.max("value").alias("value"), F.expr("bool_or(value IS NULL) AS asks")
    )
    instants_df = materialize(instants_df, "instants").withColumn(
        "slice", F.floor(F.unix_seconds("at") / slice_seconds)
    )
    carry_forward_df = (
        instants_df.groupBy("key", "slice")
        .agg(F.max("value").alias("value"))
        .select("key", "slice", max_preceding("slice", "key").alias("before_slice"))
    )
    return (
        instants_df.withColumn("within_slice", max_preceding("at", "key", "slice"))
        .filter("asks")
        .join(carry_forward_df, ["key", "slice"])
        .selectExpr("key", "at", "coalesce(within_slice, before_slice) AS value")
    )


def _is_same_version() -> Column:
    """Compare a revisit with its original by their strongest common validator; null if they share none."""

    def normalized_etag(headers_col: str) -> Column:
        return F.regexp_replace(header(headers_col, "ETag"), "^W/", "")

    digest = F.upper("payload_digest")
    original_digest = F.upper("original_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        original_digest, ":", 1
    )
    return F.coalesce(
        normalized_etag("http_headers") == normalized_etag("original_headers"),
        header("http_headers", "Last-Modified")
        == header("original_headers", "Last-Modified"),
        F.when(same_algorithm, digest == original_digest),
    )


def _header_name(line: Column) -> Column:
    return F.lower(F.trim(F.substring_index(line, ":", 1)))


def _with_merged_headers(df: DataFrame) -> DataFrame:
    """Add ``merged_headers``: the original's headers, updated with the revisit's where updates are allowed."""

    def split_headers(headers_col: str) -> Column:
        return F.array_remove(F.split(F.coalesce(headers_col, F.lit("")), "\r\n"), "")

    connection_options = F.split(
        F.lower(F.coalesce(header("http_headers", "Connection"), F.lit(""))), r"\s*,\s*"
    )
    excluded = F.concat(
        F.lit([*_CONTENT_FIELDS, *_CONNECTION_FIELDS]), connection_options
    )
    updates = F.filter(
        split_headers("http_headers"),
        lambda line: ~F.array_contains(excluded, _header_name(line)),
    )
    names = F.transform("updates", _header_name)
    unchanged = F.filter(
        split_headers("original_headers"),
        lambda line: ~F.array_contains(names, _header_name(line)),
    )
    merged = F.array_join(F.concat(unchanged, "updates"), "\r\n")
    return df.withColumn("updates", updates).withColumn("merged_headers", merged)


def resolve_revisits(records_df: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Give each revisit of the server-not-modified profile, among parsed ``records``, the content it stands for.

    The original is the latest complete response with status 200 that was captured strictly earlier under the same
    canonical URL. The two are compared by entity tag (weakly), or else by modification date, or else by payload
    digest. Returns ``record_id``, ``url``, ``canonical_url``, ``captured_at``, ``original_record_id``,
    ``original_captured_at`` and an ``outcome``:

    * ``resolved``: ``http_headers`` are the merged headers and ``payload`` is the original's. Otherwise both are null.
    * ``validator_mismatch``: the original is another version. No older response is tried.
    * ``no_common_validator``: nothing shows that it is the same version.
    * ``no_earlier_response``: there is no original.
    * ``unplaced``: the revisit has no usable URL or date.

    Of responses captured at the same instant, the greatest record id wins, and then the greatest hash of the content.
    A repeated response counts once, and a repeated revisit gives a row each time. Payloads of any length pass through
    one join and no window. An empty table gives an empty one. Other columns are ignored.
    """
    records_df = records_df.withColumn("canonical_url", canonical_url(F.col("url")))
    is_full_response = F.expr(
        "warc_type = 'response' AND http_status = 200 AND is_truncated IS NOT TRUE"
    )
    is_revisit = F.expr(
        "warc_type = 'revisit' AND profile RLIKE '/revisit/server-not-modified>?$'"
    )
    revisit = F.struct("record_id", "url", "http_headers", "payload_digest")
    captures_df = records_df.select(
        F.col("canonical_url").alias("key"),
        F.col("captured_at").alias("at"),
        F.when(is_full_response, F.expr(_RESPONSE_EXPR)).alias("value"),
        F.when(is_revisit, revisit).alias("revisit"),
    )
    captures_df = materialize(captures_df, "captures")
    events_df = captures_df.filter(
        "key IS NOT NULL AND at IS NOT NULL AND (value IS NOT NULL OR revisit IS NOT NULL)"
    )
    links_df = materialize(
        as_of_join(events_df.drop("revisit"), slice_seconds), "revisit-links"
    )

    content_cols = (
        "http_headers AS original_headers",
        "payload_digest AS original_digest",
        "payload",
    )
    originals_df = apply_bloom_filter(
        records_df.selectExpr(f"{_RESPONSE_EXPR} AS value", *content_cols),
        links_df,
        ["value"],
    )
    originals_df = materialize(originals_df.distinct(), "originals", compression="zstd")
    outcome = (
        F.when(F.expr("key IS NULL OR at IS NULL"), "unplaced")
        .when(F.col("value").isNull(), "no_earlier_response")
        .when(F.col("is_same"), "resolved")
        .when(~F.col("is_same"), "validator_mismatch")
        .otherwise("no_common_validator")
    )
    classified_df = (
        captures_df.filter("revisit IS NOT NULL")
        .select("key", "at", "revisit.*")
        .join(links_df, ["key", "at"], "left")
        .join(originals_df, "value", "left")
        .withColumn("is_same", _is_same_version())
        .withColumn("outcome", outcome)
    )
    return _with_merged_headers(classified_df).selectExpr(
        "record_id",
        "url",
        "key AS canonical_url",
        "at AS captured_at",
        "outcome",
        "value.record_id AS original_record_id",
        "value.captured_at AS original_captured_at",
        "if(outcome = 'resolved', merged_headers, NULL) AS http_headers",
        "if(outcome = 'resolved', payload, NULL) AS payload",
    )
