"""Find all occurrences of many short patterns in one text using a suffix array."""

from __future__ import annotations

import numpy as np

from changescope.llm.arrays import concat_ranges


def _dense_ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key, given the indices that sort the keys."""
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return ranks


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offset of every suffix of ``text``, sorted by at least the first ``depth`` symbols.

    Uses prefix doubling, except that each pass packs as many ranks as fit into a sort key instead of just two.
    """
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    prefix_length = 1
    while True:
        bits_per_rank = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = np.zeros(len(text), np.int64)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks = _dense_ranks(keys, order)


def _bisect(
    text: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    symbols: np.ndarray,
):
    """Binary search each range for the first suffix whose leading symbol in ``text`` is at least the target symbol."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = text[suffixes[middle]] < symbols[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def find_all(
    text: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pattern matches as parallel arrays of start offsets and pattern indices.

    Symbols are non-negative integers. Pattern ``i`` is ``patterns[i, :lengths[i]]``; empty patterns never match.
    The suffixes that begin with a pattern form a contiguous range, which binary search narrows one symbol at a time,
    vectorised across all patterns.
    """
    max_length = patterns.shape[1]
    suffixes = build_suffix_array(text, max_length)
    padded_text = np.concatenate([text, np.full(max_length, -1, text.dtype)])
    low = np.zeros(len(patterns), np.int64)
    high = np.where(lengths > 0, len(text), 0)
    for depth in range(max_length):
        active = np.flatnonzero((lengths > depth) & (low < high))
        symbols = patterns[active, depth]
        low[active] = _bisect(
            padded_text[depth:], suffixes, low[active], high[active], symbols
        )
        high[active] = _bisect(
            padded_text[depth:], suffixes, low[active], high[active], symbols + 1
        )
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        np.arange(len(patterns)), high - low
    )
