"""Read and write WARC files and parse their records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changescope.llm.frames import SLICE_BYTES

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$")
_GZIP_MAGIC = b"\x1f\x8b"


def _read_record(stream: BinaryIO, record: bytearray) -> None:
    """Append the next record to ``record`` incrementally, so that bytes read before an error are preserved."""
    while (line := stream.readline()) and (line.strip() or not record):
        record += line if line.strip() else b""
    record += line
    length_match = _CONTENT_LENGTH.search(record)
    remaining_bytes = int(length_match[1]) if length_match else 0
    while remaining_bytes and (
        chunk := stream.read1(min(remaining_bytes, SLICE_BYTES))
    ):
        record += chunk
        remaining_bytes -= len(chunk)


def split_records(content: bytes | pa.Buffer) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped WARC file.

    Malformed content and a truncated final record are also yielded; both are marked during parsing. A gzip stream that
    is corrupt rather than truncated raises an error.
    """
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    has_more = True
    while has_more:
        record = bytearray()
        try:
            _read_record(stream, record)
            has_more = bool(record)
        except EOFError:
            has_more = False
        if record:
            yield bytes(record)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` (a directory or glob) into one row per record: ``file`` and raw ``record``.

    Gzip is not splittable, so a task holds one whole file as stored (Spark limits this to 2 GB) and decompresses it
    one record at a time. An empty directory produces an empty DataFrame.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                records, batch_bytes = [], 0
                for record in split_records(content.as_buffer()):
                    records.append(record)
                    if (batch_bytes := batch_bytes + len(record)) >= SLICE_BYTES:
                        yield pa.record_batch(
                            {"file": [file] * len(records), "record": records}
                        )
                        records, batch_bytes = [], 0
                if records:
                    yield pa.record_batch(
                        {"file": [file] * len(records), "record": records}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "file string, record binary")


def write_warc(raw_records: DataFrame, path: str, record_col: str = "record") -> None:
    """Write raw records to a new directory, one gzipped WARC file per task. Nulls and other columns are dropped."""
    records = raw_records.select(F.col(record_col).cast("string")).dropna()
    records.write.text(path, compression="gzip", lineSep=_BLANK_LINE)


def header(headers: Column | str, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive), or null if it is missing or empty."""
    return F.nullif(
        F.btrim(F.regexp_extract(headers, rf"(?imd)^{name}:(.*)", 1), F.lit(" \t\r")),
        F.lit(""),
    )


def _extract_header_bytes(content: Column) -> Column:
    """Return the bytes before the first blank line. They are not decoded, so their length is a valid byte offset."""
    return F.substring_index(content.cast("string"), _BLANK_LINE, 1)


def _unfold_headers(headers_col: str) -> Column:
    return F.regexp_replace(F.make_valid_utf8(headers_col), r"\r\n[ \t]+", " ")


def parse_records(raw_records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse one raw WARC record per row using built-in Spark functions, so that unused fields can be pruned.

    The output has ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``, ``payload_digest`` and
    ``is_truncated`` (marked as truncated, or shorter than its declared length). HTTP responses are split into
    ``http_status``, ``http_headers`` (CRLF-separated) and a binary ``payload``. For other records, the payload is the
    entire content block.

    The output has one row per input row. Missing or malformed fields are null, and all fields are null if the input is
    null or not a WARC record. Other columns are ignored.
    """
    content = F.col(record_col).cast("binary")
    records = (
        raw_records.select(
            F.when(F.startswith(content, F.lit(b"WARC/")), content).alias("record")
        )
        .withColumn("head", _extract_header_bytes(F.col("record")))
        .withColumn("fields", _unfold_headers("head"))
        .withColumn("length", header("fields", "Content-Length").try_cast("int"))
        .withColumn(
            "block",
            F.expr(
                "substring(record, octet_length(head) + 5, nvl(length, length(record)))"
            ),
        )
        .withColumn(
            "http_head",
            F.when(
                F.startswith("block", F.lit(b"HTTP/")),
                _extract_header_bytes(F.col("block")),
            ),
        )
    )
    has_length_mismatch = ~F.col("length").eqNullSafe(F.length("block"))
    return records.select(
        header("fields", "WARC-Record-ID").alias("record_id"),
        F.lower(header("fields", "WARC-Type")).alias("warc_type"),
        F.btrim(header("fields", "WARC-Target-URI"), F.lit("<>")).alias("url"),
        F.regexp_extract(
            header("fields", "WARC-Date"), r"^\d{4}-.*T.*(?:Z|[+-]\d\d:\d\d)$", 0
        )
        .try_cast("timestamp")
        .alias("captured_at"),
        header("fields", "WARC-Profile").alias("profile"),
        header("fields", "WARC-Payload-Digest").alias("payload_digest"),
        (F.col("fields").rlike("(?imd)^WARC-Truncated:") | has_length_mismatch).alias(
            "is_truncated"
        ),
        F.regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("http_status"),
        F.regexp_replace(_unfold_headers("http_head"), r"\A[^\n]*\n?", "").alias(
            "http_headers"
        ),
        F.expr("substring(block, nvl(octet_length(http_head) + 5, 1))").alias(
            "payload"
        ),
    )
