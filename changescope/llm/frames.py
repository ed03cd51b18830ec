"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changescope.llm.arrays import iter_slices

# Approximate bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_SCHEMA = pa.schema(
    {"text_hash": pa.int64(), "label": pa.int32(), "text": pa.string()}
)


def _release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 1 MB, unless a limit is already configured.

    Spark's default is 64 MB. Each task holds two off-heap copies of its batch and another in its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "1m")


def map_slices(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function to slices of a string or array column. Each task calls ``func_factory`` to get the function."""

    @F.arrow_udf(return_type)
    def map_slices_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            func_factory(),
            (
                batch_slice
                for batch in batches
                for batch_slice in iter_slices(batch, SLICE_BYTES)
            ),
        )
        _release_memory()

    return map_slices_udf(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory after each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[Iterator[dict]], Iterator[dict]],
    result_schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func`` and return its output records with the ``group_cols``.

    Unlike ``applyInArrow``, this does not load a whole group into memory, and many small groups share one batch.
    """
    schema = StructType(
        df.select(*group_cols).schema.toNullable().fields
        + StructType.fromDDL(result_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            (batch_index, record)
            for batch_index, batch in enumerate(batches)
            for record in batch.to_pylist()
        )
        results, last_flush_index = [], 0
        for key, group in groupby(
            records,
            lambda indexed_record: {
                name: indexed_record[1][name] for name in group_cols
            },
        ):
            batch_index, first_record = next(group)
            if batch_index > last_flush_index:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, last_flush_index = [], batch_index
            results += (
                key | result
                for result in func(
                    chain([first_record], (record for _, record in group))
                )
            )
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return map_batches(
        df.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols),
        process_partition,
        schema,
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Callable]
) -> Callable[[], Callable]:
    """Cache the result of ``factory`` per Python worker, so that the worker's tasks share it and its state.

    A worker unpickles a broadcast value once and keeps it until it runs a plan that does not use it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Callable:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def sanitize_utf8(col_name: str) -> Column:
    """Return a text column as valid UTF-8, which Arrow requires. Invalid bytes are replaced with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that identifies documents even with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.col(id_col).isNull().alias("is_unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in range(len(existing_names) + 1)
        if (name := f"_spare{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_results(
    df: DataFrame, join_key: Column, results: DataFrame, on: str = "doc"
) -> DataFrame:
    """Left-join ``results`` where its ``on`` column equals ``join_key``. Its other columns replace same-named ones."""
    temp_col = unused_column_name(df)
    results = results.withColumnRenamed(on, temp_col)
    result_cols = [column for column in results.columns if column != temp_col]
    return (
        df.withColumn(temp_col, join_key)
        .drop(*result_cols)
        .join(results, temp_col, "left")
        .drop(temp_col)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample whole texts for model training, up to ``max_rows`` rows and ``max_bytes`` in total.

    ``labels`` has two columns, the id and the label. The result has ``text`` and ``label``, with one row per distinct
    (document, label) pair. Documents are sampled in text hash order, so the sample does not depend on partitioning.
    Null ids and labels are ignored.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        sanitize_utf8(text_col).alias("text"),
    )
    sort_cols = ["doc.text_hash", "doc.id", "label"]
    sampled_docs = (
        texts.selectExpr("doc", "doc.id", "nvl(octet_length(text), 0) AS bytes")
        .where(F.col("bytes") <= max_bytes)
        .join(labels.toDF("id", "label").dropna().distinct(), "id")
        .distinct()
        .orderBy(*sort_cols)
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy(*sort_cols)))
        .where(F.col("bytes_so_far") <= max_bytes)
        .select("doc", "label")
    )
    return (
        texts.join(F.broadcast(sampled_docs), "doc")
        .select(*sort_cols, "text")
        .distinct()
        .select(*_SAMPLE_SCHEMA.names)
    )


def fit_in_task(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], object]
) -> dict[str, np.ndarray]:
    """Call ``fit(texts, labels)`` on a :func:`labelled_sample` in one task, and collect only the model's attributes."""

    def fit_model(table: pa.Table) -> dict[str, np.ndarray]:
        table = table.sort_by([("text_hash", "ascending"), ("label", "ascending")])
        return vars(fit(table["text"].combine_chunks(), table["label"].to_numpy()))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.dumps(
            fit_model(
                pa.Table.from_batches(
                    (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
                )
            )
        )
        _release_memory()
        yield pa.record_batch({"model": [model]})

    # Spark starts no task for an empty sample, so that case is fitted on the driver.
    results = sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(results[0].model)
        if results
        else fit_model(_SAMPLE_SCHEMA.empty_table())
    )
