"""Tests for WARC parsing and revisit resolution. All archives are synthetic; some are deliberately corrupt."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from changescope.llm.revisits import resolve_revisits
from changescope.llm.urls import canonical_url
from changescope.llm.warc import parse_records, read_warc, split_records, write_warc

URL = "http://example.org/a"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(name, kind, second, http_lines, body=b"", url=URL, fields=()) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    date = (
        "soon"
        if second is None
        else f"{datetime(2026, 1, 1, tzinfo=UTC) + timedelta(seconds=second):%FT%TZ}"
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"warc-record-id: {name}",
        f"WARC-Date: {date}",
    ]
    warc_headers += [
        f"WARC-Target-URI: {url}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block


def response(name, second, *headers, status=200, body=None, **options) -> bytes:
    body = name.encode() if body is None else body
    return record(
        name, "response", second, [f"HTTP/1.1 {status} Text", *headers], body, **options
    )


def revisit(name, second, *headers, fields=(), **options) -> bytes:
    return record(
        name,
        "revisit",
        second,
        ["HTTP/1.1 304", *headers],
        fields=[NOT_MODIFIED, *fields],
        **options,
    )


def resolve(spark, records, **options) -> list:
    parsed_df = parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )
    return resolve_revisits(
        parsed_df.selectExpr("*", "1 AS key", "2 AS value", "3 AS outcome"), **options
    ).collect()


def test_canonical_url_normalizes_url_variants(spark):
    cases = {
        " HTTPS://user@WWW.Example.org.:443?b=2&utm_source=x&a=1#top": "example.org/?a=1&b=2",
        "<http://example.org:80/A?>": "example.org/A",
        "http://example.org:443/a#b?c": "example.org:443/a",
        "http://[::1]:8080": "[::1]:8080/",
        "dns:example.org": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_plain_and_gzipped_files_round_trip(spark, tmp_path):
    bodies = [b"", bytes(range(256)) * 20_000, b"\r\n\r\nWARC/1.1\r\n\r\n"]
    records = [
        response(f"é{n}", n, "X-Long: one", "\ttwo", body=body) + b"\r\n\r\n"
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    parsed_df = parse_records(read_warc(spark, str(tmp_path))).withColumn(
        "captured_at", F.unix_seconds("captured_at")
    )
    assert sorted(map(tuple, parsed_df.collect())) == [
        (
            f"é{n}",
            "response",
            URL,
            1767225600 + n,
            None,
            None,
            False,
            200,
            "X-Long: one two",
            body,
        )
        for n, body in enumerate(bodies)
        for _ in range(2)
    ]


def test_written_records_are_read_back_byte_for_byte(spark, tmp_path):
    records = [
        response(f"r{n}", n, body=body)
        for n, body in enumerate([b"", bytes(range(256)), b"\r\n\r\n"] * 2)
    ]
    write_warc(
        spark.createDataFrame([(raw,) for raw in [*records, None]], "record binary"),
        str(tmp_path / "out"),
    )
    assert sorted(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)
    assert all(
        file.read_bytes().startswith(b"\x1f\x8b")
        for file in tmp_path.glob("out/part-*")
    )


def test_truncated_file_yields_partial_last_record():
    complete = response("a", 0)
    last = response("b", 1, body=random.Random(0).randbytes(50_000))
    first, partial = split_records(
        gzip.compress(complete + b"\r\n\r\n" + last)[:-20_000]
    )
    assert (
        first == complete
        and last.startswith(partial)
        and 1000 < len(partial) < len(last)
    )


def test_as_of_join_matches_brute_force_across_time_slices(spark, as_if_large):
    rng = random.Random(4)
    urls = [URL] * 5 + [f"{URL}/{i}" for i in range(5)]
    responses, revisits = (
        [(rng.randrange(300), f"{kind}{n}", rng.choice(urls)) for n in range(90)]
        for kind in "ab"
    )
    records = [
        response(name, second, 'ETag: "x"', url=url) for second, name, url in responses
    ]
    records += [
        revisit(name, second, 'ETag: W/"x"', url=f"{url}#again")
        for second, name, url in revisits
    ]
    expected = {
        name: max(
            (
                (ts, id_)
                for ts, id_, response_url in responses
                if response_url == url and ts < second
            ),
            default=(0, None),
        )[1]
        for second, name, url in revisits
    }
    rows = resolve(spark, records, slice_seconds=7)
    assert {row.record_id: row.original_record_id for row in rows} == expected and len(
        rows
    ) == len(revisits)
    assert {
        row.record_id: row.payload and row.payload.decode() for row in rows
    } == expected


def test_resolution_outcomes_with_duplicate_and_malformed_records(spark):
    last_modified = "Last-Modified: Monday"
    digest = "WARC-Payload-Digest: sha1:AAAA"
    records = [
        response("older", 1, 'ETag: "old"'),
        *[response("full", 2, 'etag: "new"', last_modified, fields=[digest])] * 2,
        response("error", 3, status=503),
        response("declared cut", 4, fields=["WARC-Truncated: time"]),
        response("short", 5)[:-2],
        record(
            "other profile",
            "revisit",
            6,
            [],
            fields=["WARC-Profile: urn:identical-payload-digest"],
        ),
        *[revisit("by tag", 9, 'ETag: "new"', "Last-Modified: Friday")] * 2,
        revisit("by date", 9, last_modified),
        revisit("by digest", 9, fields=[digest.lower()]),
        revisit("old tag", 9, 'ETag: "old"', last_modified),
        revisit("other algorithm", 9, fields=["WARC-Payload-Digest: sha256:BBBB"]),
        revisit("too early", 1, 'ETag: "old"'),
        revisit("undated", None),
        revisit("without address", 9, url=""),
        None,
        b"",
        b"\xff\xfe no record",
    ]
    rows = resolve(spark, records)
    assert sorted(
        (row.record_id, row.outcome, row.original_record_id, row.payload)
        for row in rows
    ) == [
        ("by date", "resolved", "full", b"full"),
        ("by digest", "resolved", "full", b"full"),
        ("by tag", "resolved", "full", b"full"),
        ("by tag", "resolved", "full", b"full"),
        ("old tag", "validator_mismatch", "full", None),
        ("other algorithm", "no_common_validator", "full", None),
        ("too early", "no_earlier_response", None, None),
        ("undated", "unplaced", None, None),
        ("without address", "unplaced", None, None),
    ]


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "ETag: x",
        "Content-Length: 4",
        "Content-Encoding: gzip",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: 1",
    ]
    revisit_headers = [
        "ETag: x",
        "content-length: 0",
        "SET-COOKIE: c",
        "Age: 5",
        "Connection: close, X-Hop",
        "X-Hop: 2",
    ]
    (row,) = resolve(
        spark,
        [response("full", 1, *stored_headers), revisit("again", 2, *revisit_headers)],
    )
    expected_headers = [
        "Content-Length: 4",
        "Content-Encoding: gzip",
        "X-Hop: 1",
        "ETag: x",
        "SET-COOKIE: c",
        "Age: 5",
    ]
    assert row.http_headers.split("\r\n") == expected_headers


def test_large_payload_is_not_truncated(spark):
    body = random.Random(1).randbytes(12_000_000)
    (row,) = resolve(
        spark,
        [response("full", 1, "ETag: x", body=body), revisit("again", 2, "ETag: x")],
    )
    assert row.payload == body


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert (
        resolve_revisits(parse_records(read_warc(spark, str(tmp_path)))).collect() == []
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []) == []
