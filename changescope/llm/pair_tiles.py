"""Count pairs of frequency-ranked ids using direct addressing.

The pair matrix is partitioned into square tiles, and a pair's key packs its tile index followed by its cell offset.
Small ids are frequent, so most pairs fall into a few hot tiles near the origin. Dense tiles are counted with a single
``bincount``. The rest use a sparse format of sorted coordinates and counts, so empty cells cost nothing.

Counts are shuffled by tile. Hot tiles are split into strips of a few rows to avoid skewing a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from changescope.llm.arrays import get_lengths, list_array

ID_BITS = 31
STRIP_SCHEMA = "strip long, cells array<int>, counts array<long>"

_SIDE_BITS = 10
_CELL_BITS = 2 * _SIDE_BITS
_COLUMN_BITS = ID_BITS - _SIDE_BITS
_STRIP_BITS = _SIDE_BITS + 3
_HOT_TILES_PER_SIDE = 4
# With at least this many entries, scanning every cell of a tile is cheaper than sorting. Counts are unaffected.
_DENSE_ENTRIES = 1 << _CELL_BITS - 3
_PROBE_STEP = 64
# Approximate number of entries a task aggregates per pass.
_ENTRIES_PER_PASS = 1 << 21

Counts = tuple[np.ndarray, np.ndarray]


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & (1 << bits) - 1


def encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a single int64 key."""
    left = left.astype(np.int64)
    right = right.astype(np.int64)
    tiles = left >> _SIDE_BITS << _COLUMN_BITS | right >> _SIDE_BITS
    return (
        tiles << _CELL_BITS
        | _low_bits(left, _SIDE_BITS) << _SIDE_BITS
        | _low_bits(right, _SIDE_BITS)
    )


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys into left and right ids. Inverse of :func:`encode_pair_keys`."""
    tiles = keys >> _CELL_BITS
    cells = _low_bits(keys, _CELL_BITS)
    left = tiles >> _COLUMN_BITS << _SIDE_BITS | cells >> _SIDE_BITS
    return left, _low_bits(tiles, _COLUMN_BITS) << _SIDE_BITS | _low_bits(
        cells, _SIDE_BITS
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _count_dense(tile: int, keys: np.ndarray, weights: np.ndarray) -> Counts:
    totals = np.bincount(_low_bits(keys, _CELL_BITS), weights)
    cells = np.flatnonzero(totals)
    return tile << _CELL_BITS | cells, totals[cells].astype(np.int64)


def _count_sparse(keys: np.ndarray, weights: np.ndarray) -> Counts:
    order = np.argsort(keys)
    starts = _run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(weights[order], starts, dtype=np.int64)


def count_keys(keys: np.ndarray, weights: np.ndarray) -> Counts:
    """Return the distinct keys, grouped by tile, and the sum of weights for each key."""
    tiles = keys >> _CELL_BITS
    is_sparse = np.ones(len(keys), bool)
    dense_counts = []
    sampled_tiles, sample_counts = np.unique(tiles[::_PROBE_STEP], return_counts=True)
    for tile in sampled_tiles[sample_counts * _PROBE_STEP >= _DENSE_ENTRIES].tolist():
        indices = np.flatnonzero(tiles == tile)
        is_sparse[indices] = False
        dense_counts.append(_count_dense(tile, keys[indices], weights[indices]))
    return _concat_counts(
        [*dense_counts, _count_sparse(keys[is_sparse], weights[is_sparse])]
    )


def _concat_counts(pieces: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*pieces))
    return keys, counts


def _batch_counts(pieces: Iterable[Counts]) -> Iterator[list[Counts]]:
    buffer, n_entries = [], 0
    for piece in pieces:
        buffer.append(piece)
        n_entries += len(piece[0])
        if n_entries >= _ENTRIES_PER_PASS:
            yield buffer
            buffer, n_entries = [], 0
    if buffer:
        yield buffer


def count_occurrences(key_batches: Iterable[np.ndarray]) -> Iterator[Counts]:
    """Yield partial counts for a stream of key batches, using bounded memory."""
    for pieces in _batch_counts(
        (keys, np.ones(len(keys), np.int8)) for keys in key_batches
    ):
        yield count_keys(*_concat_counts(pieces))


def to_strip_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Convert the output of :func:`count_keys` to a record batch with :data:`STRIP_SCHEMA`.

    Each row holds one strip or whole tile, identified by the first key in its range.
    """
    bits = np.where(
        np.maximum(*decode_pair_keys(keys)) >> _SIDE_BITS < _HOT_TILES_PER_SIDE,
        _STRIP_BITS,
        _CELL_BITS,
    )
    strips = keys >> bits << bits
    offsets = np.append(_run_starts(strips), len(keys))
    cells = list_array(offsets, (keys - strips).astype(np.int32))
    return pa.record_batch(
        {
            "strip": strips[offsets[:-1]],
            "cells": cells,
            "counts": list_array(offsets, counts),
        }
    )


def _entries(batch: pa.RecordBatch) -> Iterator[Counts]:
    lengths = get_lengths(batch["cells"])
    starts = _run_starts(np.cumsum(lengths) >> _CELL_BITS).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        rows = batch[start:end]
        strips = np.repeat(rows["strip"].to_numpy(), lengths[start:end])
        yield strips + rows["cells"].flatten().to_numpy(), rows[
            "counts"
        ].flatten().to_numpy()


def merge_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[Counts]:
    """Sum counts by key over :data:`STRIP_SCHEMA` rows sorted by strip. Only the current tile is kept across passes."""
    carryover: list[Counts] = []
    for pieces in _batch_counts(
        piece for batch in batches for piece in _entries(batch)
    ):
        keys, counts = count_keys(*_concat_counts(carryover + pieces))
        in_last_tile = keys >> _CELL_BITS == keys.max() >> _CELL_BITS
        carryover = [(keys[in_last_tile], counts[in_last_tile])]
        yield keys[~in_last_tile], counts[~in_last_tile]
    yield from carryover
