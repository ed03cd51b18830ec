"""Exact top-k maximum inner product search, implemented as a Voronoi-partitioned kNN join.

The algorithm follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012):

1. Assign queries and data to the cell of their nearest pivot. Vectors are projected onto a sphere with one extra
   dimension, where a higher inner product corresponds to a smaller distance.
2. Group neighbouring query cells, and search each group's own (home) cells in a first pass.
3. Use each query's k-th best score to bound its search radius. Combined with the hyperplanes between pivots and
   per-cell statistics, this gives the distance range to search in every other cell, so a data row is replicated only
   to the groups that need it.
4. Process each group in tiles of bounded size, which spreads a skewed cell over many tasks, and merge the results.

Pruning efficiency depends on how clustered the vectors are, but the result is always exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changescope.llm.arrays import get_lengths, concat_ranges
from changescope.llm.frames import map_slices, with_struct_fields
from changescope.sources.schemas import TableSchema
from changescope.sources.scratch import materialize

# Limits driver memory and broadcast size: the driver holds the pivots and a few statistics for each.
MAX_PIVOTS = 4096
# Sample size for fitting the pivots: rows per pivot, and a cap on the total number of vector components.
_SAMPLE_PER_PIVOT = 8
_SAMPLE_COMPONENTS = 1 << 22
# Safety margin added to every bound, much larger than any floating-point rounding error.
_TOLERANCE = 1e-5
_ROWS_PER_PRODUCT = 256
_LONG = np.iinfo(np.int64)
_CELLS_SCHEMA = TableSchema(
    "cells", "cell int, data_rows bigint, home int, query_blocks int"
)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize components as ``floor(scale * x)``. Return null if the vector is null or has a null, NaN or infinity."""
    vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    lengths = get_lengths(vectors)
    matrix.reshape(-1)[
        concat_ranges(np.arange(len(vectors)) * dimensions, lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects data, scaled by the maximum norm, onto the unit sphere, and queries onto its equator."""

    dimensions: int
    longest: float

    def points(self, vectors: pa.ListArray, are_queries: bool) -> np.ndarray:
        matrix = _to_matrix(vectors, self.dimensions).astype(np.float64)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.longest,
                np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0)),
            ]
        )

    def distances_at(self, queries: pa.ListArray, scores: pa.Array) -> np.ndarray:
        """Convert each query's score to a distance in the projected space, or NaN if the score is null or clamped."""
        norms = np.linalg.norm(
            _to_matrix(queries, self.dimensions).astype(np.float64), axis=1
        )
        scores = scores.to_numpy(zero_copy_only=False).astype(np.float64)
        cosines = (
            np.where(scores > _LONG.min + 1, scores, np.nan)
            / np.maximum(norms, 1)
            / self.longest
        )
        return np.sqrt(np.maximum(np.minimum(norms, 1) + 1 - 2 * cosines, 0))


def _iter_chunks(rows: Sequence) -> Iterator[Sequence]:
    return (
        rows[start : start + _ROWS_PER_PRODUCT]
        for start in range(0, len(rows) or 1, _ROWS_PER_PRODUCT)
    )


def _find_nearest_pivots(
    chunks: Iterable[np.ndarray], pivots: np.ndarray
) -> list[np.ndarray]:
    """Return the index of and distance to the nearest pivot for every point in ``chunks``."""
    chunk_distances = (_pairwise_distances(points, pivots) for points in chunks)
    nearest = (
        (distances.argmin(axis=1).astype(np.int32), distances.min(axis=1))
        for distances in chunk_distances
    )
    return list(map(np.concatenate, zip(*nearest)))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Seed pivots with k-means++ so that every cluster is covered, then move them to their cells' centroids."""
    rng = np.random.default_rng(0)
    sq_norms = (sample**2).sum(axis=1)
    pivot_indices = []
    min_sq_distances = np.full(len(sample), 4.0)
    while len(pivot_indices) < n_pivots and min_sq_distances.max() > _TOLERANCE**2:
        pivot_indices.append(
            index := rng.choice(
                len(sample), p=min_sq_distances / min_sq_distances.sum()
            )
        )
        min_sq_distances = np.clip(
            sq_norms + sq_norms[index] - 2 * (sample @ sample[index]),
            0,
            min_sq_distances,
        )
    pivots = sample[pivot_indices]
    for _ in range(3):
        nearest, _ = _find_nearest_pivots(_iter_chunks(sample), pivots)
        _, cells, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
        pivots = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(pivots, cells, sample / sizes[cells, None])
    return pivots


def _assign_cells(
    df: DataFrame,
    sphere: _SphereProjection,
    pivots: np.ndarray,
    are_queries: bool,
    numbers: np.ndarray,
) -> DataFrame:
    """Add a unique ``row`` id and the nearest pivot's ``cell`` and ``distance``, then materialize the result."""

    def find_cells(vectors: pa.ListArray) -> pa.StructArray:
        nearest, distances = _find_nearest_pivots(
            (sphere.points(chunk, are_queries) for chunk in _iter_chunks(vectors)),
            pivots,
        )
        return pa.StructArray.from_arrays(
            [numbers[nearest].astype(np.int32), distances], ["cell", "distance"]
        )

    assigned = with_struct_fields(
        df,
        map_slices(
            F.col("vector"), lambda: find_cells, "struct<cell: int, distance: double>"
        ),
    )
    return materialize(
        assigned.withColumn("row", F.monotonically_increasing_id()), "cells"
    )


def _summarize_cells(df: DataFrame, n_cells: int) -> np.ndarray:
    """Return each cell's row count, distinct id count, and minimum and maximum distance from its pivot."""
    summary = np.tile([0, 0, np.inf, -np.inf], (n_cells, 1))
    aggregates = (
        F.count("*"),
        F.count_distinct("id"),
        F.min("distance"),
        F.max("distance"),
    )
    for cell, *values in df.groupBy("cell").agg(*aggregates).collect():
        summary[cell] = values
    return summary.T


def _group_cells(
    query_counts: np.ndarray, pivots: np.ndarray, max_queries: int
) -> Iterator[np.ndarray]:
    """Greedily group non-empty query cells around the largest. Only a single-cell group may exceed ``max_queries``."""
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        seed_pivot = pivots[remaining[query_counts[remaining].argmax()]]
        remaining = remaining[
            np.argsort(_pairwise_distances(seed_pivot[None], pivots[remaining])[0])
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(query_counts[remaining]), max_queries, "right"), 1
        )
        yield remaining[:n_cells]
        remaining = remaining[n_cells:]


def _compute_search_ranges(
    batches: Iterator[pa.RecordBatch],
    sphere: _SphereProjection,
    pivots: np.ndarray,
    summary: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the range of pivot distances to search per group and cell, given each query's k-th best ``score``."""
    _, id_counts, min_distances, max_distances = summary
    for queries in (chunk for batch in batches for chunk in _iter_chunks(batch)):
        points = sphere.points(queries["vector"], are_queries=True)
        groups = queries["group"].to_numpy()
        distances = _pairwise_distances(points, pivots)
        query_cells = queries["cell"].to_numpy()
        # A cell with more than k distinct ids guarantees k candidates, even after excluding the query's own id.
        upper_bound = np.where(id_counts > k, distances + max_distances, np.inf).min(
            axis=1
        )
        radius = (
            np.fmin(
                upper_bound, sphere.distances_at(queries["vector"], queries["score"])
            )[:, None]
            + _TOLERANCE
        )
        # Hyperplane pruning: a cell lies beyond the bisector between its pivot and the query's pivot.
        sq_diff = (
            distances**2
            - distances[np.arange(len(query_cells)), query_cells, None] ** 2
        )
        is_needed = (
            sq_diff
            <= 2
            * radius
            * (_pairwise_distances(pivots[query_cells], pivots) + _TOLERANCE)
            + _TOLERANCE
        )
        is_needed &= (
            (id_counts > 0)
            & (distances - radius <= max_distances)
            & (distances + radius >= min_distances)
        )
        near = np.where(is_needed, distances - radius, np.inf)
        far = np.where(is_needed, distances + radius, -np.inf)
        for group in np.unique(groups):
            cells = np.flatnonzero(is_needed[groups == group].any(axis=0)).astype(
                np.int32
            )
            bounds = (
                near[groups == group].min(axis=0)[cells],
                far[groups == group].max(axis=0)[cells],
            )
            yield pa.record_batch(
                [np.full_like(cells, group), cells, *bounds],
                ["group", "cell", "near", "far"],
            )


def _exact_inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute integer inner products in doubles, which are exact below 2**53, using Python ints for rare large ones."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    is_large = (
        np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)) >= 2.0**52
    )
    scores = np.where(is_large, 0, left @ right.T).astype(np.int64)
    for row in np.flatnonzero(is_large.any(axis=1)):
        exact_scores = data[is_large[row]].astype(object) @ queries[row].astype(object)
        scores[row, is_large[row]] = np.clip(exact_scores, _LONG.min + 1, _LONG.max)
    return scores


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, dimensions: int, skip_own_id: bool
) -> pa.Table:
    """Return the top k rows for each query within one data block."""
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    query_matrix, data_matrix = (
        _to_matrix(table["vector"].combine_chunks(), dimensions)
        for table in (queries, data)
    )
    results = [np.empty((3, 0), np.int64)]
    k = min(k, len(data))
    for start in range(0, len(queries) if k else 0, _ROWS_PER_PRODUCT):
        chunk = slice(start, start + _ROWS_PER_PRODUCT)
        scores = _exact_inner_products(query_matrix[chunk], data_matrix)
        if skip_own_id:
            scores[query_ids[chunk, None] == data_ids] = _LONG.min
        cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
        is_better = scores > cutoff
        is_tied = (scores == cutoff) & (cutoff > _LONG.min)
        remaining_slots = k - is_better.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_better
            | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        results.append(
            np.stack([start + rows, data_ids[columns], scores[rows, columns]])
        )
    rows, ids, scores = np.hstack(results)
    return pa.table(
        {
            "row": queries["row"].take(rows),
            "query_id": query_ids[rows],
            "id": ids,
            "score": scores,
        }
    )


class VoronoiJoin:
    """A two-pass kNN join of ``(id, vector)`` queries and data. Construction runs the first pass and plans the second.

    ``routes`` holds, for both passes, the range of distances from each ``cell``'s pivot that a ``group`` must search.
    """

    def __init__(
        self,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        skip_own_id: bool,
        n_pivots: int | None,
        tile: tuple[int, int],
    ):
        norm = (
            "sqrt(aggregate(vector, 0D, (total, x) -> total + CAST(x AS DOUBLE) * x))"
        )
        stats = data.selectExpr("size(vector) size", f"{norm} norm").union(
            queries.selectExpr("size(vector)", "NULL")
        )
        *sphere_args, n_rows = stats.selectExpr(
            "nvl(max(size), 0)", "greatest(max(norm), 1D)", "count(norm)"
        ).first()
        sphere = _SphereProjection(*sphere_args)
        n_pivots = n_pivots or min(4 * isqrt(n_rows) + 1, MAX_PIVOTS)
        sample_size = min(
            n_pivots * _SAMPLE_PER_PIVOT,
            _SAMPLE_COMPONENTS // (sphere.dimensions + 1) + 1,
        )
        sample = (
            data.orderBy(F.xxhash64("id", "vector"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = _fit_pivots(
            sphere.points(sample if n_rows else pa.array([[]], sample.type), False),
            n_pivots,
        )

        # Among duplicate vectors, only the smallest ids can reach the top k. Keep one extra for the query's own id.
        id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        candidates = (
            data.withColumn("place", id_rank)
            .filter(F.col("place") <= k + 1)
            .drop("place")
        )
        self._data = _assign_cells(
            candidates,
            sphere,
            pivots,
            are_queries=False,
            numbers=np.arange(len(pivots)),
        )
        summary = _summarize_cells(self._data, len(pivots))
        # Assign each query to the nearest cell that can supply k candidates, so that the first pass yields a bound.
        eligible_cells = np.flatnonzero(summary[1] >= min(k + 1, summary[1].max()))
        queries = _assign_cells(
            queries,
            sphere,
            pivots[eligible_cells],
            are_queries=True,
            numbers=eligible_cells,
        )
        query_counts, group_by_cell = _summarize_cells(queries, len(pivots))[0], {}
        for group, cells in enumerate(_group_cells(query_counts, pivots, tile[0])):
            group_by_cell |= dict.fromkeys(
                cells.tolist(), (group, int(-(-query_counts[cells].sum() // tile[0])))
            )
        cells = [
            (cell, int(row_count), *group_by_cell.get(cell, ()))
            for cell, row_count in enumerate(summary[0])
        ]
        cells = F.broadcast(_CELLS_SCHEMA.rows(data.sparkSession, cells))
        self._queries = queries.join(cells, "cell").withColumnRenamed("home", "group")
        self._groups = cells.selectExpr("home AS `group`", "query_blocks").distinct()
        self._k, self._rows_per_tile = k, tile[1]
        self._solve = partial(
            _compute_tile_top_k,
            k=k,
            dimensions=sphere.dimensions,
            skip_own_id=skip_own_id,
        )

        home_routes = cells.dropna().selectExpr(
            "home AS `group`", "cell", "data_rows", "0D near", "double('inf') far"
        )
        self._home_winners = materialize(
            self._ranked(self._tile_winners(home_routes)), "home-winners"
        )
        kth_scores = self._queries.join(
            self._home_winners.filter(F.col("rank") == k).select("row", "score"),
            "row",
            "left",
        )
        compute_ranges = partial(
            _compute_search_ranges, sphere=sphere, pivots=pivots, summary=summary, k=k
        )
        second_pass_routes = (
            kth_scores.sortWithinPartitions("group")
            .mapInArrow(
                lambda batches: compute_ranges(batches),
                "`group` int, cell int, near double, far double",
            )
            .groupBy("group", "cell")
            .agg(F.min("near").alias("near"), F.max("far").alias("far"))
            .join(cells, "cell")
            .filter("NOT `group` <=> home")
        )
        self._abroad = materialize(
            second_pass_routes.select(*home_routes.columns), "routes"
        )
        self.routes = home_routes.union(self._abroad)

    def copies(self, routes: DataFrame) -> DataFrame:
        """Replicate each data row to every group whose search range includes it."""
        return self._data.join(routes, "cell").filter("distance BETWEEN near AND far")

    def _tile_winners(self, routes: DataFrame) -> DataFrame:
        sizes = routes.groupBy("group").agg(
            F.expr(f"int(sum(data_rows) div {self._rows_per_tile}) + 1 AS data_blocks")
        )
        # Small enough to broadcast: at most one row per pivot.
        block_counts = F.broadcast(sizes.join(self._groups, "group"))
        keys = ["group", "query_block", "data_block"]

        def group_by_tile(df: DataFrame, side: str, other_side: str):
            hash_sql = f"pmod(hash(row), {side}_blocks) AS {side}_block"
            explode_sql = (
                f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
            )
            df = df.select("group", "row", "id", "vector")
            return (
                df.join(block_counts, "group")
                .select(*df.columns, F.expr(hash_sql), F.expr(explode_sql))
                .groupBy(*keys)
            )

        compute_top_k = self._solve
        schema = "row long, query_id long, id long, score long"
        tiles = group_by_tile(self._queries, "query", "data").cogroup(
            group_by_tile(self.copies(routes), "data", "query")
        )
        return tiles.applyInArrow(
            lambda left, right: compute_top_k(left, right), schema
        )

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= self._k)

    def winners(self) -> DataFrame:
        return self._ranked(
            self._home_winners.drop("rank").union(self._tile_winners(self._abroad))
        )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    n_pivots: int | None = None,
    tile: tuple[int, int] = (1024, 8192),
) -> DataFrame:
    """Return the ``k`` data rows with the highest inner product for each query, or all rows if there are fewer.

    Both inputs need an integer id and an integer vector (see :func:`quantize`). The output has ``query_id``, a 1-based
    ``rank``, the data's ``id_col`` and ``score``. ``skip_own_id`` excludes data rows with the same id as the query.
    A task holds about ``tile[0]`` queries and ``tile[1]`` data rows at a time. By default, the number of pivots grows
    with the square root of the row count. Pivots are fitted on a bounded sample, which does not affect the result.

    Ties are broken by ascending id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores that overflow 64 bits are clamped. Duplicate data rows can occupy several ranks, and each
    duplicate query gets its own results. Empty input produces empty output. Other columns are ignored.
    """
    if k < 1 or n_pivots is not None and not 1 <= n_pivots <= MAX_PIVOTS:
        raise ValueError(f"k must be positive and n_pivots between 1 and {MAX_PIVOTS}")

    def select_valid(df: DataFrame) -> DataFrame:
        df = df.select(
            F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>")
        ).toDF("id", "vector")
        return df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")

    top_k = VoronoiJoin(
        select_valid(queries), select_valid(data), k, skip_own_id, n_pivots, tile
    ).winners()
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")
