"""Build a filtered, deduplicated, decontaminated and tokenised training corpus from a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changescope.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_classifier", stages.keep_sound_documents),
    ("line_dedup", stages.remove_repeated_lines),
    ("minhash_near_dedup", stages.keep_one_per_group),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("sentencepiece_encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the documents in ``sf_dir``, which also contains the labels and the benchmark."""
    return stages.run_stages(spark, STAGES, sf_dir)
