"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 50_000
# Caps the broadcast size. A key outside the top 10,000 holds under 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

_SIZE_PATTERN = re.compile(r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)i?b?")
_SIZE_ESTIMATE_PATTERN = re.compile(r"Statistics\(sizeInBytes=([^,)]+)")


def parse_size_bytes(size: str) -> float:
    """Parse a Spark config or plan size, such as ``-1``, ``10MB``, ``1.5 KiB`` or ``2.1E+22 B``, into bytes."""
    number, unit = _SIZE_PATTERN.fullmatch(size.strip().lower()).groups()
    return float(number) * 1024 ** "bkmgtpe".index(unit or "b")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``. Without one, they do not fit.

    The estimate is read from the plan, so no job runs.
    """
    spark = df.sparkSession
    threshold = parse_size_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if threshold < 0:
        return False
    [(plan,)] = spark.sql("EXPLAIN COST SELECT * FROM {rows}", rows=df).collect()
    estimate = _SIZE_ESTIMATE_PATTERN.search(plan)
    return estimate is not None and parse_size_bytes(estimate[1]) <= threshold


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (inner, left, semi or anti), salting hot keys to distribute them across tasks.

    Adaptive query execution cannot split a skewed join when one side is aggregated on the join key, as lookups
    usually are. Instead, keys with more than ``rows_per_shard`` rows are sharded by the hash of ``spread_by``, a
    high-cardinality column, and only their lookup rows are replicated per shard. The salt is deterministic, so
    task retries are safe. The key columns of ``df`` are read twice.

    If the lookup is small enough, a broadcast join is used without salting, since ``df`` is then not shuffled.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys = F.broadcast(
        df.groupBy(*keys)
        .agg(F.expr(f"CAST(ceil(count(*) / {rows_per_shard}) AS INT) AS _shards"))
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    # Null join keys never match, so they can be spread across partitions to avoid skew.
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = F.when(has_null_key, F.hash(spread_by)).otherwise(
        F.expr(f"nvl(pmod(hash(`{spread_by}`), _shards), 0)")
    )
    salted_df = (
        df.join(hot_keys, keys, "left").withColumn("_shard", salt).drop("_shards")
    )
    replicated_lookup_df = (
        lookup_df.join(hot_keys, keys, "left")
        .selectExpr("*", "explode(sequence(0, nvl(_shards, 1) - 1)) AS _shard")
        .drop("_shards")
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_shard"], how).drop("_shard")
