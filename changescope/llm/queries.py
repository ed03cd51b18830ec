"""Queries that run each corpus operator over its full input table in a data directory."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.llm.curriculum import plan_curriculum, ramp_from_uniform
from changescope.llm.decontamination import find_contamination
from changescope.llm.inputs import PIECE_BPE, WORD_BPE, read_table, tokenizer_file
from changescope.llm.line_dedup import dedup_lines
from changescope.llm.main_text import extract_main_text
from changescope.llm.near_duplicates import find_near_duplicates
from changescope.llm.phrases import mine_collocations
from changescope.llm.pieces import encode_pieces
from changescope.llm.quality import QualityModel, fit_quality, grade_quality
from changescope.llm.token_counts import count_tokens
from changescope.llm.top_k import quantize, top_k_join
from changescope.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    out_of_fold_scores,
    score_toxicity,
)
from changescope.operators.ranking import number_rows

CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
PHRASES_PER_LANGUAGE = 2000


def equivalent_sql(name: str) -> str:
    """Return brute-force DuckDB SQL equivalent to the named query. It reads views named after the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 256)
    )
    return top_k_join(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_BPE, tokenizer_dir),
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "is_lossless")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a three-grade model on the labels: 0 for low quality, 1 for high quality but toxic, 2 for other high quality."""
    grade_expr = (
        "CASE quality WHEN 0 THEN 0 WHEN 1 THEN if(toxic = 1, 1, 2) END AS grade"
    )
    ratings = read_table(spark, data_dir, "labels").selectExpr("doc_id", grade_expr)
    return fit_quality(read_table(spark, data_dir, "documents"), ratings, n_grades=3)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, ``P(grade >= 1)`` and whether it passes the quality filter."""
    graded = grade_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 75% similarity threshold on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ by at most one word from an earlier line in the corpus."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "CAST(size(removed_lines) AS LONG) AS n_removed",
        "removed_lines",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_BPE, tokenizer_dir),
    ).selectExpr(
        "doc_id",
        "CAST(nvl(octet_length(text), 0) AS LONG) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at the fixed and per-language thresholds.

    A quarter of the ids are held out, and their labels are never read. The remaining labels are used to train the
    network and to calibrate the thresholds on out-of-fold scores.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    thresholds = calibrate_thresholds(out_of_fold_scores(docs, labels), labels)
    return flag_toxic(
        score_toxicity(docs, fit_toxicity(docs, labels)),
        thresholds,
        default=TOXICITY_THRESHOLD,
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS LONG) AS n_chars"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words, among those occurring at least 100 times."""
    return mine_collocations(read_table(spark, data_dir, "documents")).filter(
        F.col("rank") <= PHRASES_PER_LANGUAGE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in a corpus-sized data mixture.

    Sources are sorted by name and assigned cyclic weights 1, 2, 3, 1 and so on. Training starts with a uniform mixture
    and ramps steadily towards the higher-weighted sources, so that the average over the full run matches the weights.
    """
    docs = read_table(spark, data_dir, "documents")
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    schedule = ramp_from_uniform(
        sources.selectExpr("source", "(number - 1) % 3 + 1 AS weight")
    )
    return plan_curriculum(docs, schedule).usage().withColumnRenamed("id", "doc_id")
