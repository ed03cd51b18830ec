"""Near-duplicate document clustering with MinHash LSH.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no further cost.
Signatures are split into bands, and nodes that share a band become candidates. Candidate pairs are filtered by
agreement on the whole signature, then verified against the full shingle sets, which are computed only for candidates.
Oversized buckets are never expanded into all pairs: :mod:`crowds` finds their edges with an exact similarity search.
Connected components are computed with alternating large-star and small-star passes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changescope.llm.crowds import CandidatePairGenerator, CrossComponentPairs
from changescope.llm.frames import (
    document_key,
    map_slices,
    unused_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from changescope.llm.shingles import MinHashSettings
from changescope.operators.columns import with_column_no_pushdown
from changescope.operators.graph import connected_components
from changescope.operators.keyed import first_per_key
from changescope.operators.sieve import apply_bloom_filter, bloom_filter_join
from changescope.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

# Buckets above this size are searched with prefix filtering. The threshold affects the plan, never the result.
MAX_PAIRED_BUCKET = 6
# Merge rounds continue while more than this fraction of candidate pairs are verified. A full search always follows.
_MIN_YIELD = 0.05


def _compute_band_buckets(nodes: DataFrame, minhash: MinHashSettings) -> DataFrame:
    rows_per_band = minhash.band_rows
    band_values_sql = ", ".join(
        f"signature[band * {rows_per_band} + {row}]" for row in range(rows_per_band)
    )
    banded = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    return banded.selectExpr("node", f"xxhash64(band, {band_values_sql}) AS bucket")


def _find_shared_buckets(bands: DataFrame, max_paired_bucket: int) -> DataFrame:
    """Return the buckets with multiple nodes, flagging oversized ones as ``is_crowded``.

    Each task shuffles at most ``max_paired_bucket + 1`` rows per bucket, just enough to detect an oversized one.
    """
    return (
        bands.withColumn(
            "place", F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
        )
        .filter(F.col("place") <= max_paired_bucket + 1)
        .groupBy("bucket")
        .agg(F.collect_list("node").alias("members"))
        .filter("size(members) > 1")
        .withColumn("is_crowded", F.size("members") > max_paired_bucket)
    )


def _build_candidate_sets(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame, minhash: MinHashSettings
) -> DataFrame:
    """Return the candidate nodes with their full ``shingles``. ``is_crowded`` flags nodes in any oversized bucket."""
    oversized_members = bloom_filter_join(
        _compute_band_buckets(nodes, minhash),
        buckets.filter("is_crowded"),
        ["bucket"],
        "left_semi",
    )
    candidates = (
        buckets.filter("NOT is_crowded")
        .selectExpr("explode(members) AS node", "is_crowded")
        .union(oversized_members.selectExpr("node", "true"))
        .groupBy("node")
        .agg(F.bool_or("is_crowded").alias("is_crowded"))
    )
    candidates = materialize(
        bloom_filter_join(nodes, materialize(candidates, "candidate-nodes"), ["node"]),
        "candidates",
    )
    full_set_col = map_slices(
        F.col("text"),
        lambda: minhash.full_sets,
        "struct<fingerprint: binary, shingles: array<long>>",
    )
    sets = with_column_no_pushdown(
        apply_bloom_filter(texts, candidates, ["doc"]), "full", full_set_col
    ).select("full.*")
    is_first = (
        F.row_number().over(Window.partitionBy("fingerprint").orderBy("fingerprint"))
        == 1
    )
    return (
        sets.withColumn("is_first", is_first)
        .filter("is_first")
        .drop("is_first")
        .join(candidates, "fingerprint")
    )


def _with_pair_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids ``a`` and ``b`` with structs of the node id and the given columns."""
    details = sets.selectExpr("node", f"struct(node, {', '.join(columns)}) AS details")
    for side in "ab":
        pairs = pairs.withColumnRenamed(side, "node").join(details, "node").drop("node")
        pairs = pairs.withColumnRenamed("details", side)
    return pairs


def _find_lsh_pairs(
    buckets: DataFrame, sets: DataFrame, minhash: MinHashSettings
) -> DataFrame:
    """Return the pairs from small buckets whose signatures agree in enough positions.

    Pairs with both nodes in oversized buckets are skipped, because :class:`CandidatePairGenerator` covers them.
    """
    pairs = (
        buckets.filter("NOT is_crowded")
        .selectExpr("members", "explode(members) AS a")
        .selectExpr("a", "explode(filter(members, b -> a < b)) AS b")
        .distinct()
    )
    agreements_sql = (
        "size(array_remove(zip_with(a.signature, b.signature, (x, y) -> x = y), false))"
    )
    return (
        _with_pair_columns(pairs, sets, "signature", "is_crowded")
        .filter(
            f"NOT (a.is_crowded AND b.is_crowded) AND {agreements_sql} >= {minhash.min_agreements}"
        )
        .selectExpr("a.node AS a", "b.node AS b")
    )


def _confirmed_links(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Filter the materialized ``pairs`` to those with an exact Jaccard similarity of at least ``min_percent``.

    Edge endpoints sort by document key, so the minimum node of a component has its smallest document id.
    """
    paired_sets = apply_bloom_filter(
        sets, pairs.selectExpr("explode(array(a, b)) AS node"), ["node"]
    )
    edges = _with_pair_columns(pairs, paired_sets, "doc", "size", "shingles").filter(
        f"size(array_intersect(a.shingles, b.shingles)) * {100 + min_percent}L >= (a.size + b.size) * {min_percent}"
    )
    return materialize(
        edges.selectExpr("struct(a.doc, a.node) AS a", "struct(b.doc, b.node) AS b"),
        "links",
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHashSettings, max_paired_bucket: int
) -> DataFrame:
    """Map each connected non-root ``node`` to its ``component``, a struct of the root's document key and node id."""
    buckets = materialize(
        _find_shared_buckets(_compute_band_buckets(nodes, minhash), max_paired_bucket),
        "buckets",
    )
    sets = materialize(_build_candidate_sets(texts, nodes, buckets, minhash), "sets")
    pair_generator = CandidatePairGenerator(
        sets.filter("is_crowded"), minhash.min_percent
    )
    pairs = materialize(
        _find_lsh_pairs(buckets, sets, minhash).union(pair_generator.likely_pairs()),
        "pairs",
    )

    def build_components(edges: DataFrame) -> tuple[DataFrame, CrossComponentPairs]:
        components = materialize(connected_components(edges), "stars")
        return components, pair_generator.between(
            components.selectExpr("node.node", "component.node AS root")
        )

    (components, cross_pairs), is_merging = (
        build_components(_confirmed_links(pairs, sets, minhash.min_percent)),
        True,
    )
    for seed in count():
        is_final_round = not (is_merging and cross_pairs.is_costly())
        pairs = materialize(
            (
                cross_pairs.all_pairs()
                if is_final_round
                else cross_pairs.promising_pairs(seed)
            ),
            "pairs",
        )
        edges = _confirmed_links(pairs, sets, minhash.min_percent)
        n_edges = edges.count()
        if is_final_round:
            components = (
                connected_components(components.union(edges)) if n_edges else components
            )
            return components.selectExpr("node.node", "component")
        if n_edges:
            components, cross_pairs = build_components(components.union(edges))
        is_merging = n_edges > _MIN_YIELD * pairs.count()


def _assign_components(
    docs: DataFrame,
    minhash: MinHashSettings,
    max_paired_bucket: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Materialize one ``(doc, n_shingles, component)`` row per input row and discard the intermediate tables."""
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        sanitize_utf8(text_col).alias("text"),
    )
    sketch_schema = (
        "struct<size: long, fingerprint: binary, signature: array<smallint>>"
    )
    output_dir = create_scratch_folder(docs.sparkSession, "near-duplicates")
    with scratch_scope():
        sketches = with_struct_fields(
            texts, map_slices(F.col("text"), lambda: minhash.sketches, sketch_schema)
        ).drop("text")
        sketches = materialize(sketches, "sketches")
        nodes = (
            sketches.filter("fingerprint IS NOT NULL")
            .withColumn(
                "copy",
                F.row_number().over(Window.partitionBy("fingerprint").orderBy("doc")),
            )
            .filter("copy = 1")
            .select(*sketches.columns, F.monotonically_increasing_id().alias("node"))
        )
        nodes = materialize(nodes, "nodes")
        representatives = nodes.join(
            _find_components(texts, nodes, minhash, max_paired_bucket), "node", "left"
        )
        representatives = representatives.selectExpr(
            "fingerprint", "coalesce(component.doc, doc) AS first"
        )
        assignments = sketches.join(representatives, "fingerprint", "left")
        assignments = assignments.selectExpr(
            "doc", "size AS n_shingles", "coalesce(first, doc) AS component"
        )
        return store(assignments, f"{output_dir}/rows")


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashSettings = MinHashSettings(),
    max_paired_bucket: int = MAX_PAIRED_BUCKET,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return the id, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least ``minhash.min_percent``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals the row's id.

    A null, empty or blank text has no shingles and no edges. Rows with duplicate ids are treated as separate documents,
    and each produces an output row. Null ids sort last, so they are kept only if the whole component has null ids.
    Empty input produces empty output. Other columns are ignored.
    """
    return _assign_components(
        docs, minhash, max_paired_bucket, id_col, text_col
    ).select(
        F.col("doc.id").alias(id_col),
        "n_shingles",
        F.expr("component.id AS component_id"),
        F.expr("doc.id <=> component.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashSettings = MinHashSettings(),
    max_paired_bucket: int = MAX_PAIRED_BUCKET,
    id_col: str = "doc_id",
    text_col: str = "text",
    known_copies: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per :func:`find_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by a hash of the other columns.
    Rows without words are deduplicated only if both id and text match.

    ``known_copies`` holds the ids of additional rows to drop. These rows still take part in the similarity search.
    """
    key_col = unused_column_name(docs)
    decisions = _assign_components(docs, minhash, max_paired_bucket, id_col, text_col)
    decisions = decisions.selectExpr("doc", "doc.id", "doc != component AS is_dropped")
    if known_copies is not None:
        known_ids = known_copies.select(
            F.col(id_col).alias("id"), F.lit(True).alias("is_known")
        )
        decisions = decisions.join(known_ids, "id", "left").withColumn(
            "is_dropped", F.coalesce("is_known", "is_dropped")
        )
    key_flags = decisions.groupBy(F.col("doc").alias(key_col)).agg(
        F.expr("bool_or(is_dropped) AS is_dropped"),
        F.expr("count(*) > 1 AS is_repeated"),
    )
    flagged_keys = materialize(
        key_flags.filter("is_dropped OR is_repeated"), "dropped-or-repeated"
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    tiebreaker = F.xxhash64(
        F.to_json(
            F.struct(*(F.col("row")[name] for name in docs.columns if name != text_col))
        )
    )
    duplicate_rows = bloom_filter_join(
        keyed_docs,
        flagged_keys.filter("NOT is_dropped").select(key_col),
        [key_col],
        "left_semi",
    )
    deduplicated = first_per_key(
        duplicate_rows.select(F.col(key_col).alias("doc"), F.struct("*").alias("row")),
        ["doc"],
        [tiebreaker],
    )
    return (
        keyed_docs.join(flagged_keys.select(key_col), key_col, "left_anti")
        .unionByName(deduplicated.select("row.*"))
        .drop(key_col)
    )
