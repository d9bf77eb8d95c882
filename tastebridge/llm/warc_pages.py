"""Extract HTML pages from WARC records."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.warc_writer import PAGE_ID_FIELD
from tastebridge.operators.joins import split_join
from tastebridge.sources.scratch import materialize

_CHARSET = re.compile(r"""charset\s*=\s*["']?([A-Za-z0-9_-]+)""", re.I)
# Number of leading bytes to scan for a charset declaration, per the HTML standard.
_DECLARATION_BYTES = 1024
_GZIP_OR_ZLIB_FORMAT = 47
_BARE_DEFLATE_FORMAT = -15
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_ZLIB_ENCODINGS = ("gzip", "x-gzip", "deflate")
_MAX_PAGE_BYTES = 128 << 20
_BATCH_CHARACTERS = 16 << 20


def extract_html_pages(
    records: DataFrame, max_page_bytes: int = _MAX_PAGE_BYTES
) -> DataFrame:
    """Return ``page_id, url, html`` for each HTML response or revisit with status 200 in the output of ``read_warc``.

    ``page_id`` is a string: the id stored by ``write_warc``, falling back to the record id. A missing status or content
    type is accepted. Revisits are resolved by record id, falling back to payload digest; ``html`` is null if the
    original record is missing or cannot be decompressed. Empty input returns an empty DataFrame.

    A body that decompresses to more than ``max_page_bytes`` fails the job and reports its URL, rather than being
    truncated.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_batch(batch, max_page_bytes)

    field = F.col("fields").getItem
    header = F.col("http").getItem
    content_type, encoding = (
        F.coalesce(header(name), F.lit(""))
        for name in ("content-type", "content-encoding")
    )
    is_page = (
        F.coalesce(header(":status"), F.lit("200")) == "200"
    ) & content_type.rlike("(?i)^$|html")
    is_revisit = F.col("record_type") == "revisit"
    digest = field("warc-payload-digest")
    encoded = records.filter(
        F.col("record_type").isin("response", "revisit") & is_page
    ).select(
        F.coalesce(field(PAGE_ID_FIELD.lower()), field("warc-record-id")).alias(
            "page_id"
        ),
        "url",
        "record_type",
        F.array(field("warc-record-id"), digest).alias("known_as"),
        F.coalesce(field("warc-refers-to"), digest).alias("original"),
        F.struct("payload", content_type, encoding).alias("body"),
    )
    decoded = materialize(
        encoded.mapInArrow(
            decode_partition,
            encoded.drop("body").withColumn("html", F.col("url")).schema,
        )
    )
    responses = decoded.filter(~is_revisit)
    revisits = decoded.filter(is_revisit).select("page_id", "url", "original")
    html_by_key = responses.select(F.explode("known_as").alias("original"), "html")
    matched = split_join(
        html_by_key,
        materialize(revisits.select("original").distinct()),
        ["original"],
        "left_semi",
    )
    resolved = split_join(
        revisits,
        matched.groupBy("original").agg(F.min("html").alias("html")),
        ["original"],
        "left",
    )
    return responses.select("page_id", "url", "html").union(resolved.drop("original"))


def _decode_batch(
    batch: pa.RecordBatch, max_page_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``body`` with decoded ``html``, flushing a batch whenever the buffered pages reach the size limit."""
    metadata = batch.drop_columns("body")
    pages = []
    buffered_chars = 0
    for end, (url, body) in enumerate(zip(batch["url"], batch["body"]), 1):
        try:
            pages.append(decode_payload(*body.as_py().values(), max_page_bytes))
        except OverflowError as error:
            raise OverflowError(f"{url}: {error}") from None
        buffered_chars += len(pages[-1] or "")
        if buffered_chars >= _BATCH_CHARACTERS or end == len(batch):
            yield metadata[end - len(pages) : end].append_column(
                "html", pa.array(pages, pa.string())
            )
            pages, buffered_chars = [], 0


def decode_payload(
    payload: bytes,
    content_type: str = "",
    content_encoding: str = "",
    max_page_bytes: int = _MAX_PAGE_BYTES,
) -> str | None:
    """Decompress and decode a body. Charset precedence is BOM, Content-Type header, in-page declaration, then UTF-8."""
    try:
        for encoding in reversed(content_encoding.lower().split(",")):
            payload = _decompress(payload, encoding.strip(), max_page_bytes)
    except (zlib.error, OSError):
        return None
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return payload.decode("utf-16", "replace")
    declared_charsets = _CHARSET.findall(
        f"{content_type}; {payload[:_DECLARATION_BYTES].decode('latin-1')}"
    )
    for charset in () if payload.startswith(codecs.BOM_UTF8) else declared_charsets:
        try:
            # Browsers decode both of these as Windows-1252, and pages rely on it.
            use_cp1252 = codecs.lookup(charset).name in ("ascii", "iso8859-1")
            return (
                payload.decode("cp1252" if use_cp1252 else charset, "replace")
                .encode("utf-8", "replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    return payload.decode("utf-8", "replace")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    """Decompress a body. Servers also send encodings like ``none`` or ``utf-8``, which are treated as uncompressed."""
    if not body or encoding not in (*_ARROW_CODECS, *_ZLIB_ENCODINGS):
        return body
    if len(body := _inflate(body, encoding, max_bytes + 1)) > max_bytes:
        raise OverflowError(f"the page inflates beyond max_page_bytes ({max_bytes})")
    return body


def _inflate(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in _ARROW_CODECS:
        return pa.CompressedInputStream(
            pa.BufferReader(body), _ARROW_CODECS[encoding]
        ).read(max_bytes)
    try:
        return zlib.decompressobj(_GZIP_OR_ZLIB_FORMAT).decompress(body, max_bytes)
    except zlib.error:
        # Many servers send "deflate" without the zlib header that the standard requires.
        if encoding != "deflate":
            raise
        return zlib.decompressobj(_BARE_DEFLATE_FORMAT).decompress(body, max_bytes)
