"""Main text extraction from web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003): content that has the same
layout and wording on many of a site's pages is boilerplate. The outlines of a host's pages are merged by path into one
tree, stored as a table so that a host of any size is distributed across tasks. Every node gets

* a presentation importance, the entropy of the styles in which pages arrange its children, and
* a content importance, one minus the mean entropy of its words' distribution over the host's pages.

On a small host, an advert or a standard notice appears too rarely to raise that entropy. Content importance is therefore
scaled by the node's novelty, which decreases with the number of pages, across all hosts, that have the same text in the
same position.

The scores are combined bottom-up, and low-importance branches are pruned from each page. This needs no semantic markup.
However, frequency statistics cannot separate a reader's comment from an article, or classify anything on a page unlike
all others, so a branch's importance is also weighted by any hints in its markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changescope.llm.arrays import EncodedWords, hash_strings, iter_batch_slices
from changescope.llm.frames import (
    SLICE_BYTES,
    left_join_results,
    map_batches,
    map_slices,
    unused_column_name,
    sanitize_utf8,
)
from changescope.llm.outline import ARTICLE, SUSPECT, UNMARKED, outline
from changescope.llm.urls import extract_host
from changescope.operators.sieve import bloom_filter_join
from changescope.operators.skew import MAX_HOT_KEYS
from changescope.sources.scratch import materialize

_BRANCH_TYPE = pa.struct(
    {
        **dict.fromkeys(["path", "path_from_end", "style"], pa.int64()),
        **dict.fromkeys(["parent", "chars", "link_chars"], pa.int32()),
        "zone": pa.string(),
        "is_attached": pa.bool_(),
        "blocks": pa.list_(pa.int32()),
        "pieces": pa.list_(pa.int64()),
    }
)
_OUTLINE_TYPE = pa.struct(
    {
        "branches": pa.list_(_BRANCH_TYPE),
        "texts": pa.list_(pa.string()),
        "owners": pa.list_(pa.int32()),
    }
)
# Keeps the ratio of two content importances near 1 when both are near 0, as on a host with near-identical pages.
_SMOOTHING = 0.02
# Word counts for a large site's nodes are sharded across tasks, with one shard per this many pages.
_PAGES_PER_SHARD = 500


@dataclass(frozen=True)
class PruningSettings:
    """Importance scoring parameters and the threshold for pruning a branch.

    Attributes:
        min_importance: Branches scoring below this are pruned. A page's main content has a content importance of 1.
        attenuation: With s styles, a branch takes ``attenuation ** s`` of its importance from its content and the
            rest from its presentation.
        article: Weight of branches in a declared article.
        unmarked: Weight of branches with no markup hints.
        beside_article: Weight of branches outside the declared article or main section.
        furniture: Weight of branches marked as boilerplate, such as menus, adverts, forms and comments. An element
            in an article that is flagged only by a partial name match has this weight if it appears on one page, and
            approaches the article weight as it appears on more. Set all four weights to 1 to ignore markup hints.
    """

    min_importance: float = 0.5
    attenuation: float = 0.9
    article: float = 2.0
    unmarked: float = 1.0
    beside_article: float = 0.4
    furniture: float = 0.1

    def prior(self, node: dict) -> float:
        if node["zone"] == SUSPECT:
            return self.article * (self.furniture / self.article) ** (1 / node["pages"])
        return getattr(self, node["zone"])


def _propagate_context_importance(
    nodes: list[dict], content_scores: list[float], in_article: list[bool]
) -> list[float]:
    """Raise each attached branch's content importance to that of the surrounding text.

    A heading or a table label may be identical on every page and still belong to the article.
    """
    adjusted_scores = list(content_scores)
    for i, node in enumerate(nodes):
        if node["is_attached"]:
            adjusted_scores[i] = max(
                content_scores[i] if node["chars"] else 0,
                adjusted_scores[node["parent"]] if i else 0,
                in_article[i],
            )
    return adjusted_scores


def compute_keep_mask(nodes: list[dict], settings: PruningSettings) -> list[bool]:
    """Return whether to keep the text of each branch in a layout, given their style tree nodes, root first."""
    max_entropy = log(nodes[0]["pages"]) or 1.0
    priors = list(map(settings.prior, nodes))
    in_article = [
        node["zone"] == ARTICLE and settings.article > settings.unmarked
        for node in nodes
    ]
    weights = [
        priors[i] * (1 if in_article[i] else 1 - node["link_share"])
        for i, node in enumerate(nodes)
    ]
    diversity = [1 - node["content_entropy"] / max_entropy for node in nodes]
    candidates = [
        i
        for i, node in enumerate(nodes)
        if node["chars"] and weights[i] >= settings.min_importance
    ]
    if not candidates:
        return [False] * len(nodes)
    # Ignore novelty when selecting the main content branch, since a whole article may be syndicated.
    main_index = max(
        candidates,
        key=lambda i: (diversity[i] + _SMOOTHING) * weights[i] * nodes[i]["chars"],
    )
    main_score = diversity[main_index] * nodes[main_index]["novelty"] + _SMOOTHING
    # Low novelty does not penalize headings or table cells either, since unrelated sites often use the same wording.
    content_scores = (
        diversity[i] * max(node["novelty"], node["is_attached"]) + _SMOOTHING
        for i, node in enumerate(nodes)
    )
    relative_scores = _propagate_context_importance(
        nodes, [min(score / main_score, 1) for score in content_scores], in_article
    )
    node_scores = [
        importance * weight for importance, weight in zip(relative_scores, weights)
    ]

    subtree_chars = [0.0] * len(nodes)
    weighted_sums = [0.0] * len(nodes)
    composite_scores = [0.0] * len(nodes)
    contains_main = [i == main_index for i in range(len(nodes))]
    for i, node in reversed(list(enumerate(nodes))):
        if node["is_attached"] and subtree_chars[i] and not contains_main[i]:
            node_scores[i] = max(node_scores[i], weighted_sums[i] / subtree_chars[i])
        subtree_chars[i] += node["chars"]
        weighted_sums[i] += node_scores[i] * node["chars"]
        content_weight = settings.attenuation ** node["styles"]
        presentation_score = weights[i] * node["style_entropy"] / max_entropy
        composite_scores[i] = (
            1 - content_weight
        ) * presentation_score + content_weight * weighted_sums[i] / (
            subtree_chars[i] or 1
        )
        # Skip branches excluded by markup alone so that they do not lower their parent's score.
        if i and priors[i] >= settings.min_importance:
            subtree_chars[node["parent"]] += subtree_chars[i]
            weighted_sums[node["parent"]] += (
                max(composite_scores[i], node_scores[i] * node["is_attached"])
                * subtree_chars[i]
            )
        if i:
            contains_main[node["parent"]] |= (
                contains_main[i] or in_article[i] and not in_article[node["parent"]]
            )

    branch_mask = []
    for i, node in enumerate(nodes):
        branch_mask.append(
            contains_main[i]
            or branch_mask[node["parent"]]
            and max(composite_scores[i], node_scores[i]) >= settings.min_importance
        )
    return [
        is_retained and importance >= settings.min_importance
        for is_retained, importance in zip(branch_mask, node_scores)
    ]


def _with_dedup_weights(outlines: DataFrame) -> DataFrame:
    """Give all pages a ``weight`` of 1 and append the duplicates with -1, so that only duplicates are shuffled.

    Duplicates are pages of the same site with identical content outside their marked boilerplate. That content would
    otherwise be mistaken for the site's template.
    """
    content_expr = (
        f"filter(branches, branch -> branch.zone IN ('{ARTICLE}', '{UNMARKED}')).pieces"
    )
    outlines = outlines.withColumn("story", F.expr(f"xxhash64(site, {content_expr})"))
    content_groups = outlines.groupBy("story").agg(
        F.expr(
            "min(struct(xxhash64(branches.path, branches.pieces), page)).page AS first"
        ),
        F.expr("count(*) AS copies"),
    )
    duplicate_groups = materialize(
        content_groups.where("copies > 1").drop("copies"), "repeated-stories"
    )
    duplicates = (
        bloom_filter_join(outlines, duplicate_groups, ["story"])
        .where("page != first")
        .drop("first")
    )
    return outlines.withColumn("weight", F.lit(1)).unionByName(
        duplicates.withColumn("weight", F.lit(-1))
    )


def _count_pages(df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        df.groupBy(*group_cols).agg(F.sum("weight").alias("pages")).where("pages > 0")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial page counts for each word, as compact lists of word hashes and counts per node and shard."""
    for batch_slice in (
        batch_slice
        for batch in batches
        for batch_slice in iter_batch_slices(batch, "text", 2 * SLICE_BYTES)
    ):
        words = EncodedWords.split(batch_slice["text"])
        hashes = (hash_strings(words.distinct) >> np.uint64(33)).astype(np.int64)[
            words.codes
        ]
        row_indices, hashes = np.divmod(
            np.unique(
                np.repeat(np.arange(len(batch_slice)) << 31, words.counts) | hashes
            ),
            1 << 31,
        )
        occurrences = pa.table(
            batch_slice.select(["node", "weight"]).take(row_indices)
        ).append_column("word", pa.array(hashes, "int32"))
        occurrences = occurrences.append_column(
            "shard", pa.array(hashes % batch_slice["shards"].to_numpy()[row_indices])
        )
        counts = occurrences.group_by(
            ["node", "shard", "word"], use_threads=False
        ).aggregate([("weight", "sum")])
        shard_groups = counts.group_by(["node", "shard"], use_threads=False)
        yield from shard_groups.aggregate(
            [("word", "list"), ("weight_sum", "list")]
        ).to_batches()


def _compute_content_entropy(pages: DataFrame, outlines: DataFrame) -> DataFrame:
    """Compute the mean entropy of each node's words. A word that occurs on n pages has an entropy of ln(n)."""
    shard_counts = outlines.groupBy("site").agg(
        F.ceil(F.count("*") / _PAGES_PER_SHARD).alias("shards")
    )
    large_sites = F.broadcast(
        shard_counts.where("shards > 1")
        .orderBy(F.desc("shards"), "site")
        .limit(MAX_HOT_KEYS)
    )
    branch_texts_expr = "transform(branches.blocks, own -> array_join(transform(own, block -> texts[block]), ' '))"
    texts = (
        pages.join(large_sites, "site", "left")
        .selectExpr(
            "site",
            "weight",
            "shards",
            f"inline(arrays_zip(branches.path, {branch_texts_expr})) AS (path, text)",
        )
        .selectExpr(
            "xxhash64(site, path) AS node", "nvl(shards, 1) AS shards", "weight", "text"
        )
        .where("text != ''")
    )
    partial_counts = (
        map_batches(
            texts,
            _count_words,
            "node long, shard long, word_list array<int>, weight_sum_list array<long>",
        )
        .repartition("node", "shard")
        .selectExpr(
            "node",
            "shard",
            "inline(arrays_zip(word_list, weight_sum_list)) AS (word, weight)",
        )
    )
    doc_frequencies = _count_pages(partial_counts, "node", "shard", "word")
    return doc_frequencies.groupBy("node").agg(
        F.expr("avg(ln(pages)) AS content_entropy")
    )


def _compute_novelty(branches: DataFrame) -> DataFrame:
    """Compute the length-weighted mean of 1 / page count over the pieces of each node's distinct texts."""
    distinct_texts = materialize(
        _count_pages(branches, "node", "node_from_end", "pieces", "chars"), "wordings"
    )
    pieces = distinct_texts.selectExpr(
        "*",
        "pages AS weight",
        "chars / size(pieces) AS share",
        "explode(pieces) AS piece",
    )
    repeated_pieces = materialize(
        _count_pages(pieces, "piece").where("pages > 1"), "repeated-pieces"
    )
    return (
        pieces.drop("pages")
        .join(repeated_pieces, "piece", "left")
        .selectExpr(
            "explode(array(node, node_from_end)) AS node",
            "share",
            "nvl(pages, 1) AS pages",
        )
        .groupBy("node")
        .agg(F.expr("sum(share / pages) / sum(share) AS novelty"))
    )


def style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate the ``branches`` and ``texts`` of each ``page`` of a ``site`` into one row per ``node``.

    Each row has the counts of ``pages`` and ``styles``, mean ``chars`` per page, ``link_share``, ``style_entropy``
    and ``content_entropy`` in nats, and ``novelty``. Nodes keyed by ``path_from_end`` have only ``novelty``.
    """
    pages = _with_dedup_weights(outlines)
    branches = pages.selectExpr("site", "weight", "inline(branches)").selectExpr(
        "*",
        "xxhash64(site, path) AS node",
        "xxhash64(site, path_from_end) AS node_from_end",
    )
    presentation_stats = (
        branches.groupBy("node", "style")
        .agg(
            F.expr("sum(weight) AS pages"),
            *(
                F.expr(f"sum(weight * {name}) AS {name}")
                for name in ("chars", "link_chars")
            ),
        )
        .where("pages > 0")
        .groupBy("node")
        .agg(
            F.expr("sum(pages) AS pages"),
            F.expr("count(*) AS styles"),
            F.expr(
                "ln(sum(pages)) - sum(pages * ln(pages)) / sum(pages) AS style_entropy"
            ),
            F.expr("sum(chars) / sum(pages) AS chars"),
            F.expr("try_divide(sum(link_chars), sum(chars)) AS link_share"),
        )
    )
    nodes = presentation_stats.join(
        _compute_content_entropy(pages, outlines), "node", "left"
    )
    nodes = nodes.join(_compute_novelty(branches.where("chars > 0")), "node", "full")
    # Round to mask floating-point differences caused by nondeterministic summation order.
    metric_cols = "style_entropy", "content_entropy", "link_share", "chars", "novelty"
    return nodes.withColumns({name: F.round(name, 9) for name in metric_cols})


def _prune_layouts(outlines: DataFrame, settings: PruningSettings) -> DataFrame:
    """Compute the ``kept`` mask once per ``layout``, which is shared by all pages of a site with the same branches."""
    tree = materialize(style_tree(outlines), "style-tree")
    branch_cols = ["position", "parent", "zone", "is_attached"]
    layouts = (
        outlines.selectExpr(
            "layout", "site", "posexplode(branches) AS (position, branch)"
        )
        .select("layout", "site", "position", "branch.*")
        .selectExpr(
            "layout",
            *branch_cols,
            "xxhash64(site, path) AS node",
            "xxhash64(site, path_from_end) AS from_end",
        )
        .distinct()
        .join(tree, "node", "left")
        .join(
            tree.selectExpr("node AS from_end", "novelty AS novelty_from_end"),
            "from_end",
            "left",
        )
        .withColumn("novelty", F.least("novelty", "novelty_from_end"))
        .fillna(1, ["pages", "styles", "novelty"])
        .fillna(0.0)
        .groupBy("layout")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*branch_cols, *tree.columns[1:]))
            ).alias("nodes")
        )
    )

    def compute_masks(layouts: pa.ListArray) -> pa.Array:
        return pa.array(
            (compute_keep_mask(nodes.as_py(), settings) for nodes in layouts),
            pa.list_(pa.bool_()),
        )

    return layouts.select(
        "layout",
        map_slices(F.col("nodes"), lambda: compute_masks, "array<boolean>").alias(
            "kept"
        ),
    )


def _parse_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(map(outline, pages.to_pylist()), _OUTLINE_TYPE)


def extract_main_text(
    pages: DataFrame,
    settings: PruningSettings = PruningSettings(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its main ``text``: the retained blocks, in page order, joined by line feeds.

    Character references are decoded, and whitespace in a block, including ``<br>``, collapses to one space. Each page
    is parsed once in full, regardless of size or nesting depth. Only hashes and counts are shuffled to build the tree.

    Null or empty HTML produces an empty text. A page whose URL is null or has no host is treated as its own site.
    Duplicate pages count once in the tree. If branches tie as a page's main content, scores are normalized to the first.
    The row count is preserved, including for duplicate rows and empty input. Other columns pass through, nulls
    included, but an existing ``text`` column is replaced.
    """
    temp_col = unused_column_name(pages)
    site = F.coalesce(
        extract_host(F.col(url_col)),
        F.concat(F.lit("/"), F.xxhash64(html_col).cast("string")),
    )
    parsed_outline = map_slices(
        sanitize_utf8(html_col),
        lambda: _parse_outlines,
        from_arrow_type(_OUTLINE_TYPE).simpleString(),
    )
    page = F.struct(F.xxhash64(site).alias("site"), parsed_outline.alias("outline"))
    page_with_id = F.col(temp_col).withField("page", F.monotonically_increasing_id())
    pages = (
        pages.withColumn(temp_col, page)
        .withColumn(temp_col, page_with_id)
        .drop(html_col, "text")
    )
    pages = materialize(pages, "outlines", compression="zstd")

    branches_col = f"{temp_col}.outline.branches"
    texts_col = f"{temp_col}.outline.texts"
    layout_key = F.xxhash64(
        f"{temp_col}.site",
        *(f"{branches_col}.{field}" for field in ("path", "zone", "is_attached")),
    )
    outlines = pages.select(
        layout_key.alias("layout"),
        f"{temp_col}.site",
        f"{temp_col}.page",
        branches_col,
        texts_col,
    )
    keep_masks = materialize(
        _prune_layouts(outlines, settings), "verdicts"
    ).withColumnRenamed("kept", "text")
    blocks = F.zip_with(
        f"{temp_col}.outline.owners",
        texts_col,
        lambda branch_index, text: F.when(F.col("text")[branch_index], text),
    )
    return (
        left_join_results(pages, layout_key, keep_masks, on="layout")
        .withColumn("text", F.array_join(blocks, "\n"))
        .drop(temp_col)
    )
