import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changescope.llm.top_k import VoronoiJoin, quantize, top_k_join
from changescope.sources.scratch import materialize

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in data
            if id_ != query_id
        ]
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def search(spark, queries, data, k, **options):
    dfs = (spark.createDataFrame(rows, SCHEMA).coalesce(2) for rows in (queries, data))
    dfs_with_name_collisions = (
        df.selectExpr("*", "0 AS score", "0 AS cell") for df in dfs
    )
    return sorted(
        map(tuple, top_k_join(*dfs_with_name_collisions, k, **options).collect())
    )


def make_clustered_vectors(count: int, spread: int) -> list[tuple[int, list[int]]]:
    rng = np.random.default_rng(spread)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(
        0, spread, (count, 6)
    )
    return list(enumerate(vectors.astype(int).tolist()))


@pytest.mark.parametrize("spread", [2, 60, 2000])
def test_results_match_brute_force_regardless_of_pruning(spark, as_if_large, spread):
    data = make_clustered_vectors(600, spread)
    assert search(
        spark, data[::4], data, 5, n_pivots=48, tile=(16, 100)
    ) == brute_force_top_k(data[::4], data, 5)


@pytest.mark.parametrize("spread", [0.1, 0.3])
def test_each_group_receives_small_fraction_of_clustered_64d_vectors(spark, spread):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 64))[rng.integers(200, size=20_000)]
    vectors = np.floor(
        32 * (centroids + rng.normal(0, spread, centroids.shape))
    ).astype(np.int64)
    vectors_df = materialize(
        spark.createDataFrame(
            pa.table({"id": range(len(vectors)), "vector": list(vectors)})
        ),
        "vectors",
    )
    join = VoronoiJoin(
        vectors_df.filter("id % 20 = 0"), vectors_df, 5, True, None, tile=(64, 8192)
    )
    group_sizes = [
        row["count"]
        for row in join.copies(join.routes).groupBy("group").count().collect()
    ]
    print("share of the rows per group:", np.mean(group_sizes) / len(vectors))
    assert len(group_sizes) >= 15 and max(group_sizes) < len(vectors) / 4
    scores = vectors[::20] @ vectors.T
    scores[np.arange(1000), np.arange(0, 20_000, 20)] = -(2**40)
    neighbor_ids = join.winners().orderBy("query_id", "rank").toArrow()["id"].to_numpy()
    assert (
        neighbor_ids.reshape(-1, 5) == np.argsort(-scores, axis=1, kind="stable")[:, :5]
    ).all()


def test_high_dimensional_score_includes_last_component(spark):
    data = [(1, [0] * 200_000 + [3]), (2, [1] * 200_001), (3, [2])]
    assert search(spark, data, data, 1) == [(1, 1, 2, 3), (2, 1, 1, 3), (3, 1, 2, 2)]


def test_skewed_cell_is_tiled_and_ties_break_by_lowest_id(spark):
    data = [(id_, [3, 4]) for id_ in range(300, 0, -1)] + [(400, [0, 0]), (401, [4, 3])]
    queries = data[::25] + data[-3:]
    assert search(spark, queries, data, 3, tile=(4, 40)) == brute_force_top_k(
        queries, data, 3
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 3, 5]),
        (3, [7]),
        (3, [7]),
        (4, []),
        (5, [1, 1, -9]),
    ]
    rows = valid_rows + [(None, [1, 1]), (6, None), (7, [1, None])]
    assert search(spark, rows, rows, 9) == brute_force_top_k(valid_rows, valid_rows, 9)


def test_empty_join_side_returns_no_rows(spark):
    assert search(spark, [], [(1, [1])], 2) == search(spark, [(1, [1])], [], 2) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid_values = (
        "(NULL), (array(1D, NULL)), (array(double('nan'))), (array(double('-inf')))"
    )
    vectors_df = spark.sql(
        f"SELECT * FROM VALUES (array(0.5D, -0.001D)), {invalid_values} AS t(v)"
    )
    assert [
        row[0] for row in vectors_df.select(quantize(F.col("v"), 256)).collect()
    ] == [[128, -1], *[None] * 4]
