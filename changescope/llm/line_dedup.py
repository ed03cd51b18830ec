"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Identical lines are deduplicated to their first occurrence. Near duplicates among the rest are found by a
deletion-neighbourhood join (see :mod:`edit_variants`). All lines with the same variant and gaps are equally far from
any other, so each line is compared only with the earliest member of each such equivalence class. This keeps the join
linear regardless of how many lines are similar.

Every lookup table is materialized before it is joined, which lets adaptive query execution split the skewed partitions
of a frequent line or variant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.llm.edit_variants import (
    generate_deletion_variants,
    is_within_edit_distance,
)
from changescope.llm.frames import left_join_results, document_key
from changescope.operators.sieve import apply_bloom_filter, bloom_filter_join
from changescope.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

# A line is identified by its length and the hashes of its two halves, which overlap when the length is odd.
_CONTENT_KEY = ["length", "head", "tail"]


@dataclass(frozen=True)
class LineMatchSettings:
    """Criteria for treating two lines as duplicates.

    Attributes:
        unit: The unit of edit distance. Whitespace between words and at either end of a line is ignored.
        max_edits: The maximum edit distance. A line of n units has about ``n ** max_edits`` variants. Lines with
            at most this many units must match exactly, since the edits could replace them entirely.
    """

    unit: Literal["word", "character"] = "word"
    max_edits: int = 1

    def __post_init__(self) -> None:
        if self.unit not in ("word", "character") or self.max_edits < 0:
            raise ValueError(
                "unit must be 'word' or 'character', and max_edits must not be negative"
            )

    def symbols(self, line_col: str) -> Column:
        if self.unit == "word":
            return F.array_remove(F.split(line_col, r"\s"), "")
        return F.split(F.btrim(line_col, F.lit(" \t\x0b\f\r")), "")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a ``place`` key that sorts by document and line number."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).selectExpr(
        "struct(doc, number) AS place", "line"
    )


def _hash_lines(texts: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Compute each line's content key and, for odd lengths, the hashes of its halves without the middle symbol."""

    def half_hash_exprs(size_expr: str) -> list[str]:
        return [
            f"xxhash64(slice(symbols, {start}, {size_expr}))"
            for start in ("1", f"length - {size_expr} + 1")
        ]

    lines = _explode_lines(texts).select(
        "place", settings.symbols("line").alias("symbols")
    )
    head, tail = half_hash_exprs("shiftright(length + 1, 1)")
    short_head, short_tail = half_hash_exprs("shiftright(length, 1)")
    return lines.withColumn("length", F.size("symbols")).selectExpr(
        "place",
        "length",
        f"{head} AS head",
        f"{tail} AS tail",
        f"if(length % 2 = 1, {short_head}, NULL) AS short_head",
        f"if(length % 2 = 1, {short_tail}, NULL) AS short_tail",
    )


def _filter_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose ``key_col`` value occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(key_col).count().filter("count > 1").select(key_col), "repeated-keys"
    )
    return bloom_filter_join(df, duplicate_keys, [key_col], "left_semi")


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Return the position and text of the distinct lines that may have a near duplicate.

    A single edit leaves the first or the last half of a line unchanged, so a line that shares neither half with any
    other can be skipped. This optimization does not apply to larger edit distances.
    """
    positions = distinct_lines.filter(F.col("length") > settings.max_edits)
    if settings.max_edits == 1:
        half_hashes = positions.selectExpr(
            "place", "explode(array(head, ~tail, short_head, ~short_tail)) AS half"
        )
        positions = _filter_duplicate_keys(
            half_hashes.filter("half IS NOT NULL"), "half"
        )
    positions = materialize(positions.select("place").distinct(), "suspect-places")
    lines = apply_bloom_filter(
        _explode_lines(
            apply_bloom_filter(texts, positions.select("place.doc"), ["doc"])
        ),
        positions,
        ["place"],
    )
    return (
        lines.select("place", F.make_valid_utf8("line").alias("line"))
        .distinct()
        .join(positions, "place")
    )


def _generate_variants(candidates: DataFrame, settings: LineMatchSettings) -> DataFrame:
    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line_indices, keys, gaps in generate_deletion_variants(
                batch["symbols"], settings.max_edits
            ):
                yield pa.record_batch(
                    {
                        "suspect": batch["suspect"].take(line_indices),
                        "variant": keys,
                        "gaps": gaps,
                    }
                )

    lines = candidates.select("suspect", settings.symbols("line").alias("symbols"))
    return lines.mapInArrow(
        generate_batches, "suspect long, variant long, gaps array<int>"
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Return the positions of the candidates that are within the maximum edit distance of an earlier one."""
    variants = materialize(_generate_variants(candidates, settings), "variants")
    shared_variants = _filter_duplicate_keys(variants, "variant").join(
        candidates.select("suspect", "place"), "suspect"
    )
    shared_variants = materialize(shared_variants, "shared-variants")
    variant_classes = shared_variants.groupBy(
        "variant", F.col("gaps").alias("class_gaps")
    )
    variant_classes = materialize(
        variant_classes.agg(F.expr("min(struct(place, suspect)) AS earliest")),
        "variant-classes",
    )
    candidate_pairs = (
        shared_variants.join(variant_classes, "variant")
        .filter(
            f"earliest.place < place AND size(array_union(gaps, class_gaps)) <= {settings.max_edits}"
        )
        .groupBy("suspect")
        .agg(F.expr("min(earliest).suspect AS partner"))
        .join(candidates, "suspect")
        .join(
            candidates.selectExpr("suspect AS partner", "line AS earlier_line"),
            "partner",
        )
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        matches = (
            is_within_edit_distance(a.as_py(), b.as_py(), settings.max_edits)
            for a, b in zip(lines, earlier_lines)
        )
        return pa.array(matches, pa.bool_())

    return candidate_pairs.filter(
        is_near_duplicate(settings.symbols("line"), settings.symbols("earlier_line"))
    ).select("place")


def _find_lines_to_remove(texts: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Materialize the line numbers to remove, one row per affected ``doc``. Intermediate tables are discarded."""
    output_dir = create_scratch_folder(texts.sparkSession, "removed-lines")
    with scratch_scope():
        lines = materialize(_hash_lines(texts, settings), "lines")
        distinct_lines = lines.groupBy(*_CONTENT_KEY, "short_head", "short_tail")
        distinct_lines = materialize(
            distinct_lines.agg(
                F.min("place").alias("place"), F.count("*").alias("copies")
            ),
            "first-lines",
        )
        first_occurrences = distinct_lines.filter("copies > 1").select(
            *_CONTENT_KEY, F.col("place").alias("first")
        )
        duplicate_positions = (
            bloom_filter_join(lines, first_occurrences, _CONTENT_KEY)
            .filter("place != first")
            .select("place")
        )
        if settings.max_edits:
            candidates = _find_candidate_lines(
                texts, distinct_lines, settings
            ).withColumn("suspect", F.monotonically_increasing_id())
            duplicate_positions = duplicate_positions.union(
                _find_near_duplicate_lines(
                    materialize(candidates, "suspects"), settings
                )
            )
        line_numbers = F.sort_array(F.collect_set("place.number")).alias(
            "removed_lines"
        )
        return store(
            duplicate_positions.groupBy("place.doc").agg(line_numbers),
            f"{output_dir}/rows",
        )


def _remove_lines(text_col: str, line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(retained_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the array to a lambda argument. As a column, a later filter could inline it and repeat the split per line.
    return F.transform(F.array(F.split(text_col, "\n")), join_retained_lines)[0]


def dedup_lines(
    docs: DataFrame,
    settings: LineMatchSettings = LineMatchSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that duplicate an earlier line, and add their zero-based line numbers as ``removed_lines``.

    Texts are split on line feeds. Lines are ordered by document id, then line number; an earlier line counts as a
    match even if it is itself removed. Blank lines are always retained, and retained lines are not modified.

    Null and empty texts are returned unchanged, with no removed lines. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document and get the same result.
    The row count is preserved, including for empty input. Other columns pass through, nulls included, but an existing
    ``removed_lines`` column is replaced. Time and memory per text grow with its number of variants.
    """
    doc_key = document_key(id_col, text_col)
    joined = left_join_results(
        docs,
        doc_key,
        _find_lines_to_remove(
            docs.select(doc_key.alias("doc"), F.col(text_col).alias("text")), settings
        ),
    )
    removed_lines = F.col("removed_lines")
    deduped_text = F.when(removed_lines.isNull(), F.col(text_col)).otherwise(
        _remove_lines(text_col, removed_lines)
    )
    return joined.withColumns(
        {
            text_col: deduped_text,
            "removed_lines": F.coalesce(removed_lines, F.array().cast("array<int>")),
        }
    )
