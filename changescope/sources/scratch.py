"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from changescope.sources.files import HadoopFiles, OwnedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="changescope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage and return its path."""
    folder = HadoopFiles(spark).new_folder(
        f"{get_scratch_root(spark)}/changescope/{label}-{uuid.uuid4().hex}"
    )
    if (created_folders := _scope.get()) is not None:
        created_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in the block on exit, so they do not accumulate in a long-running job.

    DataFrames that read those folders must not be used afterwards.
    """
    created_folders: list[OwnedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.discard()


@contextmanager
def shuffle_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Shuffle files otherwise remain until the next driver garbage collection, so a multi-step job needs disk space for
    all of its shuffles. A DataFrame created in the block is recomputed if it is collected twice.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def store(rows: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write a new Parquet table with the given writer options and return a DataFrame that reads it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Write a DataFrame to scratch storage so it is computed only once for multiple consumers.

    Each consumer then scans only the columns it needs, and Spark has accurate size statistics when deciding
    whether to broadcast the table.
    """
    return store(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows", **options
    )


def materialize_compact(rows: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but with zstd compression, for tables that grow with the log."""
    return materialize(rows, label, compression="zstd")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with a reliable checkpoint, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
