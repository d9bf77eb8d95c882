"""Serialization and parsing of WARC records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_HEADER_LINES = re.compile(
    rb"WARC/1\.[01]\r\n((?:[!-9;-~]++:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)*+)"
)
_STATUS_LINE = re.compile(r"HTTP/\S+ ([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*+(?:;[^\r\n]*+)?\r\n")
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20


class WarcRecord(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def content(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers, with the status code under ``:status``, and the dechunked body.

        Non-HTTP blocks are returned unchanged, with no headers.
        """
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header_bytes, _, body = self.block.partition(_BLANK_LINE)
        status_line, _, header_lines = header_bytes.decode("latin-1").partition("\r\n")
        headers = _parse_header_fields(header_lines)
        if status_match := _STATUS_LINE.match(status_line):
            headers[":status"] = status_match[1]
        return headers, (
            _decode_chunked(body)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else body
        )


def serialize(fields: Mapping[str, str | None], block: bytes, compress: bool) -> bytes:
    """Serialize one WARC record, omitting None fields and percent-encoding line breaks in values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines.append(f"Content-Length: {len(block)}")
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    record = header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, 1, _GZIP_FORMAT) if compress else record


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path.

    Unlike URIs, Hadoop paths are not percent-encoded.
    """
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.S
    ).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + file_path


class WarcArchive:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer = file.read_at(len(_GZIP_MAGIC), 0)
        self._buffer_start = 0
        self._compressed = self._buffer == _GZIP_MAGIC

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of each apparently valid record starting in ``[start, end)``."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        for magic_match in re.finditer(
            re.escape(magic), self._read(start, end - start + len(magic) - 1)
        ):
            offset = start + magic_match.start()
            if next_offset := self._successor(offset):
                yield offset, next_offset

    def record(self, offset: int, next_offset: int) -> WarcRecord:
        raw_bytes = self._read(offset, next_offset - offset)
        data = (
            zlib.decompress(raw_bytes, _GZIP_FORMAT) if self._compressed else raw_bytes
        )
        fields, block_start, block_end = _parse_header(data)
        return WarcRecord(fields, data[block_start:block_end])

    def _successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if no valid record starts there.

        Only the header is retained in memory.
        """
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        header_bytes = b""
        header = None
        position = offset
        length = 0
        while raw_bytes := self._read(position, _READ_BYTES):
            position += len(raw_bytes)
            try:
                data = (
                    decompressor.decompress(raw_bytes)
                    if self._compressed
                    else raw_bytes
                )
                length += len(data)
                header = header or _parse_header(header_bytes := header_bytes + data)
            except (zlib.error, ValueError):
                return None
            if header and not self._compressed:
                block_end = offset + header[2]
                return (
                    block_end + len(_BLANK_LINE)
                    if self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
                    else None
                )
            if decompressor.eof:
                is_complete = header and length == header[2] + len(_BLANK_LINE)
                return position - len(decompressor.unused_data) if is_complete else None
        return None

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - length
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(max(length, _BUFFER_BYTES), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse a WARC header into ``(fields, block_start, block_end)``.

    Return None if more bytes are needed, and raise ValueError if the header is malformed.
    """
    header_match = _HEADER_LINES.match(data)
    header_end = header_match.end() if header_match else 0
    if data.find(b"\n", header_end) < 0:
        return None
    if not header_match or not data.startswith(b"\r\n", header_end):
        raise ValueError("not a record header")
    fields = _parse_header_fields(header_match[1].decode("utf-8", "replace"))
    if not fields.get("content-length", "").isdigit():
        raise ValueError("the header gives no length")
    return fields, header_end + 2, header_end + 2 + int(fields["content-length"])


def _parse_header_fields(lines: str) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n")
        if line
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, tolerating truncation.

    A body with no chunks is returned unchanged, since some crawlers decode it but keep the Transfer-Encoding header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        chunks.append(
            body[size_match.end() : size_match.end() + int(size_match[1], 16)]
        )
        position = size_match.end() + len(chunks[-1]) + 2
    return b"".join(chunks) if chunks else body
