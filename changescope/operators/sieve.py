"""Bloom filters that drop rows with no join match during the scan, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.skew import fits_broadcast

# The filter stores one row of two longs per 64-bit word in use, so this caps the broadcast size for any key count.
BLOOM_FILTER_WORDS = 1 << 21


def apply_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``lookup_df``, plus some false positives. Follow with an exact join.

    Builds and broadcasts a blocked Bloom filter of at most ``words`` words from the lookup keys. At the default
    size, the false positive rate is under 1% for ten million keys. More keys raise that rate, which costs time but
    never causes false negatives. Building the filter requires one extra read of ``lookup_df``.

    If the keys are small enough to broadcast, a single task builds the same filter without a shuffle.
    """
    return split_by_bloom_filter(df, lookup_df, keys, words)[0]


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`apply_bloom_filter` and rows that do not. Equal keys stay together."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 24) % {words}"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({key_hash}, {shift}) & 63 AS INT))"
        for shift in (0, 6, 12, 18)
    )
    lookup_df = lookup_df.select(*keys).to(df.select(*keys).schema.toNullable())
    if fits_broadcast(lookup_df):
        lookup_df = lookup_df.coalesce(1)
    bloom_df = lookup_df.groupBy(F.expr(f"{word_index} AS _sieve_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _sieve_bits")
    )
    might_contain = F.expr(
        f"{word_index} = _sieve_word AND (({bitmask}) & ~_sieve_bits) = 0"
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi"), df.join(
        F.broadcast(bloom_df), might_contain, "left_anti"
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or semi join a large or wide ``df`` to a small ``lookup_df``, dropping most non-matches before the shuffle."""
    return apply_bloom_filter(df, lookup_df, keys).join(lookup_df, list(keys), how)
