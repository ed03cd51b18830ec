"""Parquet tables with partition-level updates. Each table supports only one writer at a time."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from changescope.operators.keyed import diff_by_key, upsert
from changescope.sources.files import HadoopFiles
from changescope.sources.inputs import read_table
from changescope.sources.schemas import TableSchema
from changescope.sources.scratch import materialize

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Large pages let the codec match long strings repeated thousands of rows apart. Small row groups limit memory use
# in tasks that have several files open.
_HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": 4 << 20,
    "parquet.dictionary.page.size": 4 << 20,
    "parquet.block.size": 16 << 20,
}


class PartitionedTable:
    """A Parquet table partitioned by a low-cardinality column, such as a date, and optional subpartition columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        partition_col: str,
        *subpartition_cols: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition_col
        self._levels = [partition_col, *subpartition_cols]
        self._files = HadoopFiles(spark)
        self._rewrites = f"{path}/_rewrites"

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def read(self, partitions: Sequence[Any] | None = None) -> DataFrame:
        """Read the entire table, or only the given partitions without listing files in the others."""
        if partitions is None:
            return self._read_folders([self.path])
        return self._read_folders(
            [self._folder_of(partition) for partition in self.existing(partitions)]
        )

    def _folder_of(self, partition: Any) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.schema.rows(self.spark)
        reader = self.spark.read.schema(self.schema.ddl).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.schema.columns)

    def is_in(self, partitions: Sequence[Any]) -> Column:
        """Return a filter on the given partitions that enables partition pruning."""
        return F.col(self.partition).isin(list(partitions))

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def existing(self, partitions: Sequence[Any]) -> list[Any]:
        """Filter ``partitions`` to those that exist in the table."""
        folders = set(self._files.names_in(self.path))
        return [
            partition
            for partition in partitions
            if f"{self.partition}={partition}" in folders
        ]

    def writes_in(self, partition: Any) -> int:
        """Count the writes that produced a partition's files, which Spark names ``part-<task>-<write>.*``."""
        file_names = self._files.names_in(self._folder_of(partition))
        return len(
            {
                name.split("-", 2)[2].partition(".")[0]
                for name in file_names
                if name.startswith("part-")
            }
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def write_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. An interruption can lose them, so they must be reproducible."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table. To guard against a wrong path, fail if the folder holds unrelated files."""
        allowed_prefixes = (f"{self.partition}=", "_", ".")
        if unexpected := [
            name
            for name in self._files.names_in(self.path)
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} holds {unexpected[0]}, so it is not a table by {self.partition}"
            )
        writer = self._writer(df, is_whole=True)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )

    def prepare(self) -> None:
        """Prepare for an update by creating the table folder and completing any interrupted rewrite."""
        self._files.make_folder(self.path)
        for name in self._files.names_in(self._rewrites):
            staging_path = f"{self._rewrites}/{name}"
            if self._files.exists(f"{staging_path}/_READY"):
                self._apply(staging_path)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Spark replaces partitions one at a time, so an interruption could lose the only copy of some rows.
        The new data is therefore staged first, and :meth:`prepare` reapplies it after an interruption.
        """
        staging_folder = self._files.new_folder(f"{self._rewrites}/{uuid.uuid4().hex}")
        df.write.parquet(f"{staging_folder.path}/rows", compression="zstd")
        self._files.mark(f"{staging_folder.path}/_READY")
        self._apply(staging_folder.path)
        staging_folder.discard()

    def _apply(self, staging_path: str) -> None:
        self.write_partitions(
            self.spark.read.schema(self.schema.ddl).parquet(f"{staging_path}/rows")
        )
        self._files.move(f"{staging_path}/_READY", f"{staging_path}/_APPLIED")

    def _writer(self, df: DataFrame, is_whole: bool = False) -> DataFrameWriter:
        return (
            self._for_storage(df, is_whole)
            .write.option("compression", "zstd")
            .partitionBy(*self._levels)
        )

    def _for_storage(self, df: DataFrame, is_whole: bool) -> DataFrame:
        # Rebalance so that small partitions get one file each and large ones are split across tasks.
        return self.schema.conform(df).hint("rebalance", *self._levels)


class KeyedTable:
    """A table with one row per key, bucketed so that an update rewrites only the affected buckets.

    ``bucket`` is either an integer expression over the key columns or the number of hash buckets for the first key. The
    bucket count is stored next to the table on first write and is fixed from then on. Rows are soft-deleted: they stay
    in the files with ``is_deleted`` set, so consumers can detect deletions, and :meth:`read` filters them out.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        keys: Sequence[str],
        bucket: Column | int,
    ):
        self.schema = schema
        self.keys = list(keys)
        self._bucket = bucket
        self._table = PartitionedTable(
            spark, path, schema.plus("is_deleted boolean, bucket int"), "bucket"
        )

    @cached_property
    def bucket(self) -> Column:
        """The expression that assigns a row to a bucket. Only needed for writes."""
        if isinstance(self._bucket, int):
            return stored_hash_bucket(
                self._table.spark, self._table.path, self.keys[0], self._bucket
            )
        return self._bucket

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the non-deleted rows, optionally limited to the given buckets."""
        return (
            self._table.read(buckets)
            .filter("NOT is_deleted")
            .drop("is_deleted", "bucket")
        )

    def exists(self) -> bool:
        return self._table.exists()

    def prepare(self) -> None:
        self._table.prepare()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._table.overwrite(self._placed(df, F.lit(False)))

    def insert(self, df: DataFrame, buckets: Sequence[int]) -> None:
        """Append rows, skipping existing and soft-deleted keys. All rows must belong to the given buckets."""
        self.prepare()
        new_df = df.join(self._table.read(buckets), self.keys, "left_anti")
        self._table.append(self._placed(new_df, F.lit(False)))

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing stored rows with matching keys. This operation is idempotent."""
        self.prepare()
        self._merge(materialize(self._placed(df, F.lit(False)), "upserts"))

    def replace_groups(
        self, groups_df: DataFrame, buckets: Sequence[int], df: DataFrame
    ) -> None:
        """Replace groups of keys in the given buckets with ``df``, which must have at least one row per group."""
        if buckets:
            unchanged_df = self._table.read(buckets).join(
                groups_df, groups_df.columns, "left_anti"
            )
            self._table.rewrite_partitions(
                unchanged_df.unionByName(self._placed(df, F.lit(False)))
            )

    def replace_rows(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Apply the inserts, updates and deletes that turn the stored rows ``old_df`` into ``new_df``.

        Returns the diff from :func:`diff_by_key`. Unchanged buckets are not rewritten.
        """
        diff_df = materialize(
            diff_by_key(old_df, new_df.selectExpr(*self.schema.columns), self.keys),
            "difference",
        )
        changes_df = (
            diff_df.filter("action != 'kept'")
            .select(*self.keys, "action", F.coalesce("new", "old").alias("values"))
            .select(*self.keys, "action", "values.*")
        )
        self._merge(self._placed(changes_df, F.col("action") == "deleted"))
        return diff_df

    def _placed(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        return df.select(
            *self.schema.columns,
            is_deleted.alias("is_deleted"),
            self.bucket.alias("bucket"),
        )

    def _merge(self, changes_df: DataFrame) -> None:
        if buckets := self._table.partitions_of(changes_df):
            self._table.rewrite_partitions(
                upsert(self._table.read(buckets), changes_df, self.keys)
            )


def stored_hash_bucket(
    spark: SparkSession, path: str, column: str, num_buckets: int
) -> Column:
    """Return a hash bucket expression using the table's stored bucket count, or ``num_buckets`` for a new table.

    A bucket is a folder of many files and is not limited to a single task.
    """
    files = HadoopFiles(spark)
    metadata_path = f"{path}.buckets"
    if not files.exists(metadata_path):
        files.write_text(metadata_path, str(num_buckets))
    return F.pmod(F.xxhash64(column), F.lit(int(files.read_text(metadata_path)))).cast(
        "int"
    )


def write_preserving_order(
    df: DataFrame,
    path: str,
    partition_col: str,
    value: Column,
    max_open_files: int = 12,
) -> None:
    """Write a new table in one pass, preserving row order and partitioning by ``value`` as ``partition_col``.

    By default, Spark first sorts each task's rows by partition, which spills for wide rows. With concurrent writers, a
    task writes to all its partitions at once and sorts only the rows remaining after it reaches ``max_open_files``.
    """
    conf = df.sparkSession.conf
    previous_max_writers = conf.get(_MAX_FILE_WRITERS_KEY)
    conf.set(_MAX_FILE_WRITERS_KEY, max_open_files)
    try:
        df.withColumn(partition_col, value).write.options(
            **_HIGH_COMPRESSION_OPTIONS
        ).partitionBy(partition_col).parquet(path)
    finally:
        conf.set(_MAX_FILE_WRITERS_KEY, previous_max_writers)


def append_new(df: DataFrame, path: str, schema: TableSchema, key: str) -> None:
    """Append only rows with new keys to a plain Parquet table, so reruns are idempotent."""
    HadoopFiles(df.sparkSession).make_folder(path)
    existing_keys_df = read_table(df.sparkSession, path, schema).select(key)
    df.join(existing_keys_df, key, "left_anti").selectExpr(*schema.columns).write.mode(
        "append"
    ).parquet(path)
