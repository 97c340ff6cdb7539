"""Low-level WARC (ISO 28500) record serialization and sequential archive parsing."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Chunk sizes for reading and decompressing archives.
_READ_BYTES = 16 * 1024
_INFLATE_BYTES = 256 * 1024
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record, possibly partial if `problem` is set. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class MalformedRecordError(Exception):
    """Raised when the input is not a well-formed WARC record."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format (`sha1:<base32>`)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzipped_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is `None`."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, compression_level, _GZIP_WINDOW
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive, each with the `offset` of its gzip member.

    Only one record is in memory at a time. Corrupt data is reported as a record with `problem` set,
    and reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(archive)
    while reader.advance():
        headers = {}
        try:
            while not reader.is_drained():
                headers = _read_headers(reader)
                payload, problem = _read_block(reader, headers)
                yield Record(reader.offset, headers, payload, problem)
                headers = {}
        except MalformedRecordError as error:
            yield Record(reader.offset, headers, None, str(error))
            reader.resynchronise()


def _read_headers(reader: _GzipMemberReader) -> dict[str, str]:
    if reader.take(5) != b"WARC/":
        raise MalformedRecordError("not_a_record")
    header_text = reader.take_until(BLANK_LINE).decode(errors="replace")
    _version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _read_block(
    reader: _GzipMemberReader, headers: Mapping[str, str]
) -> tuple[bytes, str | None]:
    """Read a block framed only by Content-Length and return its payload and any digest error."""
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise MalformedRecordError("bad_length")
    block = reader.take(int(length))
    if reader.take(len(BLANK_LINE)) != BLANK_LINE:
        raise MalformedRecordError("bad_length")
    # Reaching the end of the gzip member verifies its CRC before the record is returned.
    reader.is_drained()
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if not _verify_digest(headers.get("warc-block-digest"), block):
        return payload, "bad_block_digest"
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if has_full_payload and not _verify_digest(
        headers.get("warc-payload-digest"), payload
    ):
        return payload, "bad_payload_digest"
    return payload, None


def _verify_digest(digest_header: str | None, content: bytes) -> bool:
    """Check `content` against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (digest_header or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return expected.upper().rstrip("=") in encoded_digests


class _GzipMemberReader:
    """Sequential reader that lazily decompresses the gzip members of a stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._compressed = stream, b""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        self._inflated = bytearray()
        self.offset = 0

    def advance(self) -> bool:
        """Advance to the next member. Return False at the end of the stream."""
        self._compressed = self._compressed or self._stream.read(_READ_BYTES)
        self._inflater, self._inflated = zlib.decompressobj(_GZIP_WINDOW), bytearray()
        self.offset = self._stream.tell() - len(self._compressed)
        return bool(self._compressed)

    def is_drained(self) -> bool:
        """Return whether the current member has been fully consumed."""
        while not self._inflated and self._inflate():
            pass
        return not self._inflated

    def take(self, size: int) -> bytes:
        """Read the next `size` bytes, or fewer at the end of the member."""
        while len(self._inflated) < size and self._inflate():
            pass
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def take_until(self, delimiter: bytes) -> bytes:
        """Read up to the next `delimiter`, which is consumed but not returned."""
        while (index := self._inflated.find(delimiter)) < 0:
            if not self._inflate():
                raise MalformedRecordError("bad_header")
        return self.take(index + len(delimiter))[:index]

    def resynchronise(self) -> None:
        """Recover from corrupt data by skipping to the next candidate gzip header."""
        if self._inflater.eof:
            return
        self._stream.seek(self.offset + 1)
        window = self._compressed = b""
        while chunk := self._stream.read(_READ_BYTES):
            window = window[-len(_GZIP_MAGIC) :] + chunk
            if (index := window.find(_GZIP_MAGIC)) >= 0:
                self._compressed = window[index:]
                return

    def _inflate(self) -> bool:
        """Decompress the next chunk. Return False if the member has ended."""
        inflater = self._inflater
        if inflater.eof:
            return False
        compressed = self._compressed or self._stream.read(_READ_BYTES)
        if not compressed:
            raise MalformedRecordError("truncated")
        try:
            self._inflated += inflater.decompress(compressed, _INFLATE_BYTES)
        except zlib.error as error:
            raise MalformedRecordError("bad_gzip") from error
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        return True
