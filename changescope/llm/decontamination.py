"""Detect benchmark contamination in documents with a prefix-filtered set join, using DataFrame functions only.

Each window of a benchmark item is a set of shingles, each at a fixed offset. A document span that contains the
required fraction of them must contain one of the window's rarest shingles, its prefix. The corpus is therefore scanned
twice: once to count the benchmark's shingles and once to join the prefixes. The offset of a matching shingle gives the
window's candidate start position. If the window fits in the document from there, the words are compared in full.

Only a bounded-size Bloom filter is broadcast to the scans. Lookup tables are materialized before joining, so Spark
knows their sizes and can split partitions skewed by a passage that many documents quote.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changescope.llm.frames import left_join_results, document_key
from changescope.operators.sieve import apply_bloom_filter
from changescope.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for matching a benchmark item in a document.

    Attributes:
        window_words: Words per sliding window over an item. A shorter item forms a single window.
        shingle_words: Words per shingle. A shorter window forms a single shingle.
        min_percent: The percentage of a window's shingles that a span of the same length must match at the same
            offsets. 100 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "1 <= shingle_words <= window_words and 0 < min_percent <= 100 must hold"
            )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``(item, window)`` pairs, with each window's words joined by spaces."""
    windows = f"transform(sequence(1, greatest(size(words) - {window_words - 1}, 1)), n -> slice(words, n, {window_words}))"
    return (
        items.select("item", _words("text").alias("words"))
        .filter("size(words) > 0")
        .selectExpr("item", f"explode({windows}) AS window")
        .selectExpr("item", "array_join(window, ' ') AS window")
        .distinct()
    )


def _build_window_shingles(windows: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return each distinct window's shingles with their ``offset`` and the number of allowed mismatches (``may_miss``)."""
    return (
        windows.select("window")
        .distinct()
        .selectExpr("window", "split(window, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {settings.shingle_words}) AS width",
        )
        .selectExpr("*", "explode(sequence(0, length - width)) AS offset")
        .selectExpr(
            "window",
            "length",
            "width",
            "offset",
            "xxhash64(width, slice(words, offset + 1, width)) AS shingle",
            f"((length - width + 1) * {100 - settings.min_percent}) div 100 AS may_miss",
        )
    )


def _build_document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the shingles of each width at every ``position``.

    Each row only references the ``words`` array. Drop it before any shuffle, which would copy it for every row.
    """
    hash_exprs = [
        f"xxhash64({n}, {', '.join(f'get(words, position + {i})' for i in range(n))})"
        for n in widths
    ]
    # posexplode_outer stops the optimizer from inferring a filter on words, which would tokenize each text twice.
    positions = texts.select("doc", _words("text").alias("words")).selectExpr(
        "*", "posexplode_outer(words) AS (position, word)"
    )
    shingle_expr = (
        hash_exprs[0]
        if len(hash_exprs) == 1
        else f"explode(array({', '.join(hash_exprs)}))"
    )
    return positions.selectExpr(
        "doc", "words", "position", f"{shingle_expr} AS shingle"
    )


def _select_prefix_shingles(shingles: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's ``may_miss + 1`` rarest shingles by corpus frequency, then drop those that never occur."""
    counts = materialize(
        apply_bloom_filter(corpus, shingles, ["shingle"]).groupBy("shingle").count(),
        "shingle-counts",
    )
    window_spec = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rarity", F.row_number().over(window_spec)
    )
    return ranked.filter("rarity <= may_miss + 1 AND count > 0").drop("rarity", "count")


def _find_occurrences(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Find each occurrence of a ``window`` in a ``doc``, with its ``start`` and ``end`` word positions."""
    probes = (
        apply_bloom_filter(corpus, prefixes, ["shingle"])
        .withColumn(
            "context_start", F.expr(f"greatest(position - {window_words - 1}, 0)")
        )
        .withColumn(
            "context",
            F.expr(f"slice(words, context_start + 1, {2 * window_words - 1})"),
        )
        .withColumn("n_words", F.size("words"))
        .drop("words")
    )
    candidate_span = "slice(context, start - context_start + 1, length)"
    n_mismatches = (
        "size(filter(sequence(1, length - width + 1), "
        "n -> slice(context, start - context_start + n, width) != slice(split(window, ' '), n, width)))"
    )
    is_match = f"array_join({candidate_span}, ' ') = window OR may_miss > 0 AND {n_mismatches} <= may_miss"
    return (
        probes.join(prefixes, "shingle")
        .withColumn("start", F.expr("position - offset"))
        .filter(f"if(start >= 0 AND start + length <= n_words, {is_match}, false)")
        .selectExpr("doc", "window", "start", "start + length AS end")
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into a sorted list of spans per document."""
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.select("doc", "start", "end")
        .distinct()
        .withColumn("is_new", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_new").over(window_spec))
        .groupBy("doc", "span")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS bounds"))
        .groupBy("doc")
        .agg(F.expr("sort_array(collect_list(bounds)) AS spans"))
    )


def _find_contaminated_docs(
    texts: DataFrame, items: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Materialize one ``(doc, spans, item_ids)`` row per contaminated document and clean up intermediate tables."""
    output_dir = create_scratch_folder(texts.sparkSession, "contamination")
    with scratch_scope():
        windows = materialize(
            _build_item_windows(items, settings.window_words), "windows"
        )
        shingles = materialize(
            _build_window_shingles(windows, settings), "window-shingles"
        )
        widths = sorted(
            row.width for row in shingles.select("width").distinct().collect()
        )
        corpus = _build_document_shingles(texts, widths or [settings.shingle_words])
        prefixes = materialize(_select_prefix_shingles(shingles, corpus), "prefixes")
        occurrences = materialize(
            _find_occurrences(corpus, prefixes, settings.window_words), "occurrences"
        )
        item_ids = occurrences.join(windows, "window").groupBy("doc")
        item_ids = item_ids.agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
        return store(
            _merge_spans(occurrences).join(item_ids, "doc"), f"{output_dir}/rows"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Annotate each document with the overlap between its full text and the benchmark.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. The added columns are
    ``n_words``; ``spans``, the word ranges ``[start, end)`` covered by matching windows; ``n_hit``, the number of words
    in those spans; ``item_ids``, the sorted ids of the matching items; and ``contaminated``.

    Null or empty text in either table has no words and matches nothing. Items with a null id contribute to ``spans``
    but are omitted from ``item_ids``, which is deduplicated. Every row of ``docs``, including duplicates and rows with
    a null id, produces one output row based on its own text. An empty benchmark flags no documents, and empty ``docs``
    gives an empty result. Other columns pass through unchanged, nulls included, unless an added column of the same
    name replaces them.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("doc"), F.col(text_col).alias("text"))
    matches = _find_contaminated_docs(
        texts,
        benchmark.select(item_id_col, item_text_col).toDF("item", "text"),
        settings,
    )
    n_words = F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")
    return (
        left_join_results(docs.withColumn("n_words", n_words), key, matches)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
