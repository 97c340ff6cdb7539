"""Tests for WARC round trips and corruption reporting. All corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from meterline.llm.jobs import archive_pages
from meterline.llm.warc import read_archives, resolve_revisits, write_archives
from meterline.llm.warc_records import (
    build_gzipped_record,
    read_records,
    format_sha1_digest,
)
from tests.helpers import assert_rows, table
from tests.llm.samples import generate_text

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (9, "http://a.example/", "<p>same é</p>"),
    (4, "http://b.example/x y\r\nWARC-Type: fake", "<p>same é</p>"),
    (7, None, None),
    (8, "http://ü.example/", ""),
    (1, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (2, "http://d.example/", generate_text(0, 300_000)),
]


def build_gzip_member(payload, **headers):
    return build_gzipped_record({"WARC-Type": "resource", **headers}, payload, 6)


def read_payloads_or_errors(archive):
    return [
        record.problem or record.payload for record in read_records(io.BytesIO(archive))
    ]


def test_archive_pages_deduplicates_payloads(spark, tmp_path, either_join):
    pages = [
        *PAGES,
        *PAGES[:2],
        (None, "u", ""),
        *[(n, "u", "hot") for n in range(20, 300)],
    ]
    conflicting_columns = {"payload": F.lit(1), "original_id": F.lit(2)}
    table(spark, SCHEMA, pages).withColumns(conflicting_columns).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            n
            for n, _, other in pages
            if n is not None and (other or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *dedup_fields))
    assert_rows(archive_pages(spark, str(tmp_path)), expected)


def test_payloads_round_trip_and_records_are_readable_by_offset(spark, tmp_path):
    archive_dir = tmp_path / "odd name 100%"
    pages_df = table(spark, SCHEMA, PAGES).coalesce(1)
    manifest_df = write_archives(pages_df, str(archive_dir), min_revisit_bytes=1)
    records_df = read_archives(spark, str(archive_dir))
    expected = [
        (n, b"" if n == 9 else (html or "").encode(), None) for n, _, html in PAGES
    ]
    assert_rows(records_df.select("page_id", "payload", "problem"), expected)
    assert [row["records"] for row in manifest_df.collect()] == [len(PAGES)]

    (archive_path,) = archive_dir.iterdir()
    assert gzip.decompress(archive_path.read_bytes()).count(b"\r\nWARC-Type: ") == len(
        PAGES
    )
    revisit = resolve_revisits(records_df).filter("page_id = 9").first()
    original = next(
        read_records(io.BytesIO(archive_path.read_bytes()[revisit["payload_offset"] :]))
    )
    assert original.payload == "<p>same é</p>".encode()
    assert (
        original.headers["warc-target-uri"]
        == "http://b.example/x%20y%0D%0AWARC-Type:%20fake"
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, SCHEMA, PAGES), str(archive_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_pages(spark, str(tmp_path)).count() == 0
    assert read_payloads_or_errors(b"") == []


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"stray bytes", "bad_gzip"),
        (build_gzip_member(b"checksum")[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(b"GET / HTTP/1.1\r\n\r\n"), "not_a_record"),
        (gzip.compress(b"WARC/1.0\r\nContent-Length: 1"), "bad_header"),
        (gzip.compress(b"WARC/1.0\r\nContent-Length: many\r\n\r\n"), "bad_length"),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n"),
            "bad_length",
        ),
        (
            gzip.compress(gzip.decompress(build_gzip_member(b"#")).replace(b"#", b"?")),
            "bad_block_digest",
        ),
        (
            build_gzip_member(
                b"one", **{"WARC-Payload-Digest": format_sha1_digest(b"other")}
            ),
            "bad_payload_digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_continues_after_corrupt_record(damaged, problem):
    assert read_payloads_or_errors(
        build_gzip_member(b"first") + damaged + build_gzip_member(b"last")
    ) == [b"first", problem, b"last"]


def test_reader_reports_truncated_last_record():
    large_payload = random.Random(0).randbytes(700_000)
    assert read_payloads_or_errors(
        build_gzip_member(large_payload) + build_gzip_member(large_payload)[:-100]
    ) == [large_payload, "truncated"]


def test_reader_accepts_format_variants_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest:\r\n sha256:{digest}\r\nCONTENT-LENGTH:3"
    record = f"{header}\r\n\r\nabc\r\n\r\n"
    assert read_payloads_or_errors(gzip.compress(record.encode() * 2)) == [
        b"abc",
        b"abc",
    ]
