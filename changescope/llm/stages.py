"""Pipeline stages that turn documents into token ids, and a runner that persists each stage's output for the next.

A stage is a function of ``(spark, docs, data_dir)`` that processes all of ``docs`` without truncating any text. It
reads only reference data from ``data_dir``. Columns outside the documents schema are dropped regardless of name, and
nulls in ``lang``, ``source`` and ``n_chars`` pass through. Empty input produces empty output. Duplicate rows are
treated identically and are not deduplicated, except by the near-duplicate stage, which keeps one of them.

The stages share executors, whose heaps are fully grown by the last stage. Stages that run Python therefore switch the
session to small Arrow batches, which does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.llm.decontamination import find_contamination
from changescope.llm.frames import use_small_batches
from changescope.llm.inputs import (
    DOCUMENT_COLUMNS,
    PIECE_BPE,
    read_table,
    tokenizer_file,
)
from changescope.llm.line_dedup import dedup_lines
from changescope.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from changescope.llm.pieces import encode_pieces
from changescope.llm.quality import grade_quality
from changescope.llm.queries import quality_model
from changescope.operators.sieve import apply_bloom_filter
from changescope.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_WORD_CACHE_BYTES = 8 << 20


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter with the quality model trained on the labelled documents in ``data_dir``. Drops null and blank texts."""
    use_small_batches(spark)
    return (
        grade_quality(docs, quality_model(spark, data_dir))
        .filter("selected")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars`` for documents that changed.

    Documents left blank by deduplication are dropped. Those that were already null, empty or blank are kept.
    """
    use_small_batches(spark)
    is_changed = F.size("removed_lines") > 0
    return (
        dedup_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def _find_known_duplicates(docs: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return the ids in ``docs`` whose original text shares a near-duplicate group with that of a smaller id.

    A document is considered only if it matches its text in ``originals_df``, possibly with some lines removed.
    Singleton groups cannot affect the result, so their lines are not compared.
    """
    groups_df = find_near_duplicates(originals_df)
    member_ids_df = groups_df.filter("NOT kept").selectExpr(
        "explode(array(doc_id, component_id)) AS doc_id"
    )

    def hash_lines(df: DataFrame, output_col: str) -> DataFrame:
        hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
        candidates_df = apply_bloom_filter(df, member_ids_df, ["doc_id"]).filter(
            F.col("text").rlike(r"\S")
        )
        return candidates_df.select("doc_id", hashes.alias(output_col)).distinct()

    versions_df = hash_lines(docs, "left").join(
        hash_lines(originals_df, "whole"), "doc_id"
    )
    derived_df = versions_df.filter("size(array_except(left, whole)) = 0")
    groups_df = materialize(
        groups_df.join(derived_df, "doc_id", "left_semi"), "former-groups"
    )
    return groups_df.join(
        groups_df.groupBy("component_id").agg(F.min("doc_id").alias("doc_id")),
        "doc_id",
        "left_anti",
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts without words are not grouped.

    Line deduplication reduces a near duplicate to the lines in which it differs. To drop these remnants too, documents
    are grouped twice: by their current text and by their original text in ``data_dir``.
    """
    use_small_batches(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        docs,
        known_copies=_find_known_duplicates(
            docs, read_table(spark, data_dir, "documents")
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark in ``data_dir``. Null and empty texts are kept."""
    flagged_df = find_contamination(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each row's SentencePiece ids and whether they round-trip to its text. Null and empty texts have no ids."""
    use_small_batches(spark)
    return encode_pieces(
        docs.select(*DOCUMENT_COLUMNS),
        tokenizer_file(PIECE_BPE),
        memo_bytes=_WORD_CACHE_BYTES,
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, passing each output to the next through shared storage."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        with scratch_scope():
            docs = store(
                stage(spark, docs, data_dir), f"{scratch_dir}/{stage_number}-{name}"
            )
    return docs
