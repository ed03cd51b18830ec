"""Shuffle wide, repetitive rows as compressed Arrow batches, at roughly their Parquet size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def repartition_packed(
    df: DataFrame,
    num_partitions: int,
    partition_col: str,
    order_by: Sequence[str],
    batch_bytes: int = 8 << 20,
) -> DataFrame:
    """Repartition rows by the integer partition ID in ``partition_col``, and drop that column.

    Spark compresses shuffle data in small row-oriented blocks, which compress poorly when they hold only a few
    rows. Instead, the rows of each Arrow batch that share a target partition are sorted by ``order_by``, serialised
    in columnar format and compressed into one binary value. They are unpacked into batches of about ``batch_bytes``.
    """
    schema = df.drop(partition_col).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in filter(len, batches):
            batch = batch.sort_by(
                [(column, "ascending") for column in (partition_col, *order_by)]
            )
            partition_ids, counts = batch[partition_col].value_counts().flatten()
            batch = batch.drop_columns(partition_col).cast(arrow_schema)
            offset = 0
            sizes = []
            payloads = []
            for count in counts.to_pylist():
                buffer = batch.slice(offset, count).serialize()
                sizes.append(buffer.size)
                payloads.append(codec.compress(buffer, asbytes=True))
                offset += count
            yield pa.record_batch(
                {"task": partition_ids, "size": sizes, "pack": payloads}
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        chunks = []
        buffered_bytes = 0
        for batch in batches:
            for size, payload in zip(batch["size"].to_pylist(), batch["pack"]):
                chunks.append(
                    pa.ipc.read_record_batch(
                        codec.decompress(payload.as_buffer(), size), arrow_schema
                    )
                )
                buffered_bytes += size
                if buffered_bytes >= batch_bytes:
                    yield pa.concat_batches(chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield pa.concat_batches(chunks)

    packed_df = df.mapInArrow(pack, "task int, size bigint, pack binary")
    return packed_df.repartitionById(num_partitions, "task").mapInArrow(unpack, schema)
