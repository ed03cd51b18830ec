"""Detect rare duplicate keys without shuffling every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.sieve import apply_bloom_filter


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], along: str
) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus some false positives. Follow with an exact count.

    ``along`` names a date or integer key column. Keys that differ only within a block of 64 of its values are
    shuffled as one count and one bitmask. A block contains a duplicate if and only if it has more rows than set
    bits. Null is treated as a regular key value. ``df`` is read twice and should be materialised.
    """
    ordinal = (
        f"unix_date(`{along}`)" if dict(df.dtypes)[along] == "date" else f"`{along}`"
    )
    block_keys = [*(key for key in keys if key != along), "_block"]
    blocked_df = df.withColumn("_block", F.expr(f"shiftright({ordinal}, 6)"))
    distinct_count = f"nvl(bit_count(bit_or(shiftleft(1L, int({ordinal} & 63)))), 0)"
    candidate_blocks = (
        blocked_df.groupBy(*block_keys)
        .agg(F.expr(f"count(*) > {distinct_count} AS _is_crowded"))
        .filter("_is_crowded")
    )
    return apply_bloom_filter(blocked_df, candidate_blocks, block_keys).drop("_block")
