"""Source and sink for WARC web archives with one gzip member per record.

Tasks stream files through Arrow file systems, so a folder can be on a shared mount, HDFS, S3,
Google Cloud Storage or Azure. Each task keeps at most one batch of records in memory.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterline.functions.columns import column
from meterline.llm.batches import SLICE_BYTES, byte_slices
from meterline.llm.summaries import join_group_summary
from meterline.llm.warc_records import (
    build_gzipped_record,
    read_records,
    format_sha1_digest,
)
from meterline.operators.joins import lookup_join
from meterline.sources.paths import SharedPath
from meterline.sources.scratch import materialize

# Non-standard WARC header that stores the page id.
PAGE_ID_HEADER = "Page-ID"

# Standard WARC profile for revisit records whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder and return each `archive` with its `records` count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response, and the rest become revisits that reference it and have no payload. Duplicate rows
    are written as identical records. A page with a null id is never a revisit's target. Null HTML
    becomes an empty payload, a null URL becomes `about:blank`, and spaces and control characters
    in URLs are percent-encoded.

    Each task writes one archive to a hidden temporary file and then renames it, so a retried task
    overwrites its own output without duplicating records.
    """
    target = SharedPath(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    output_uri = target.qualified()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(page, warc_date, compression_level)
            for page in _iter_pages(batches)
        )
        if first_record := next(records, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            count = _write_atomically(
                output_uri, filename, chain([first_record], records)
            )
            yield pa.record_batch(
                {"archive": [f"{output_uri}/{filename}"], "records": [count]}
            )

    hashed_pages = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).alias("url"),
        F.coalesce(column(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined_df = lookup_join(
        hashed_pages, originals, "content", {"content": {"original_id": "original_id"}}
    )
    return materialize(
        joined_df.drop("content").mapInArrow(
            write_partition, "archive string, records long"
        )
    )


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read the `*.warc.gz` files under `path` into one row per record, verifying every digest.

    The columns are `archive`, `offset` (the record's seek position), `headers` (keyed by lowercase
    name), `payload_bytes`, `payload` (null unless `payloads` is set) and `problem`. Common headers
    are extracted as `record_type`, `record_id`, `refers_to_record`, `url`, `payload_digest`
    (without the algorithm prefix) and `page_id`. The payload is the record block without its HTTP
    headers and is not decoded.

    Corrupt records neither fail the job nor get dropped. Each yields a row with `problem` set to
    `bad_gzip`, `truncated`, `not_a_record`, `bad_header`, `bad_length`, `bad_block_digest` or
    `bad_payload_digest`. Each file is read sequentially by a single task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path in batch["path"].to_pylist():
                yield from _record_batches(archive_path, payloads)

    reader = spark.read.format("binaryFile")
    files = reader.load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    headers = F.col("headers")
    return files.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "payload_digest": F.substring_index(
                headers["warc-payload-digest"], ":", -1
            ),
            "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit in the output of `read_archives` from the response it references.

    A revisit gets the response's `payload_bytes`, its page id as `refers_to`, and its location as
    `payload_archive` and `payload_offset`. These are null if `records` has no valid response with
    that record id. Other records have a null `refers_to` and point to their own payload.
    """
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    payload_ref = F.struct("archive", "offset", "page_id", "payload_bytes")
    is_original = (F.col("record_type") == "response") & F.col("problem").isNull()
    join_key = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    original = F.min(F.when(is_original, payload_ref)).alias("original")
    originals = materialize(
        records.groupBy(join_key.alias("refers_to_record"))
        .agg(F.count_if(is_revisit).alias("members"), original)
        .where(F.col("members") > 0)
    )
    revisits = join_group_summary(
        records.where(is_revisit), originals, "refers_to_record", "offset"
    )
    revisits = revisits.drop("members").withColumn(
        "refers_to", F.col("original.page_id")
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "original", payload_ref
    )
    payload_columns = {
        "payload_bytes": F.col("original.payload_bytes"),
        "payload_archive": F.col("original.archive"),
        "payload_offset": F.col("original.offset"),
    }
    resolved = non_revisits.unionByName(revisits, allowMissingColumns=True)
    return resolved.withColumns(payload_columns).drop("original")


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in byte_slices(batch["payload"]):
            yield from batch[row_slice].to_pylist()


def _build_record(page: dict, warc_date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    digest = format_sha1_digest(page["payload"])
    is_revisit = page["original_id"] not in (None, page["page_id"])

    def build_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date} {page_id} {digest}').urn}>"
        )

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or _NO_URL
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original_id"]) if is_revisit else None,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return build_gzipped_record(headers, block, compression_level)


def _located(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, host, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), fs_path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(fs_path)}"
    )


def _write_atomically(folder: str, filename: str, records: Iterator[bytes]) -> int:
    """Write the records to a file atomically and return the record count."""
    file_system, fs_path = _located(folder)
    temp_path = f"{fs_path}/.{filename}.{uuid.uuid4().hex}"
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for record in records:
            stream.write(record)
            count += 1
    file_system.move(temp_path, f"{fs_path}/{filename}")
    return count


def _record_batches(archive_path: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    file_system, fs_path = _located(archive_path)
    rows, batch_bytes = [], 0
    with io.BufferedReader(file_system.open_input_file(fs_path), SLICE_BYTES) as stream:
        for offset, headers, payload, problem in read_records(stream):
            size = None if payload is None else len(payload)
            rows.append(
                (
                    archive_path,
                    offset,
                    headers,
                    size,
                    payload if payloads else None,
                    problem,
                )
            )
            batch_bytes += 1024 + (size or 0)
            if batch_bytes >= SLICE_BYTES:
                yield _as_batch(rows)
                rows, batch_bytes = [], 0
    yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))
