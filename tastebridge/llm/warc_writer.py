"""Write pages to WARC files with payload deduplication."""

from __future__ import annotations

import base64
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.texts import utf8
from tastebridge.llm.warc_records import locate, serialize
from tastebridge.operators.joins import split_join
from tastebridge.sources.filesystem import Folder
from tastebridge.sources.scratch import materialize

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one record per ``page_id, url, html`` row to an empty shared directory and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id (nulls last,
    ties broken by URL) is written as a ``response`` and the rest as ``revisit`` records that reference it. Null HTML
    becomes an empty payload, and a null id or URL omits that header field. Duplicate rows produce duplicate records,
    and empty input produces no files.

    Each non-empty partition is written to a temporary file and renamed on completion. A retried task overwrites its
    own output, so executor failures neither lose nor duplicate records.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    output_path = folder.path
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        filesystem, output_dir = locate(output_path)
        filesystem.create_dir(output_dir)
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        record_count = 0
        with filesystem.open_output_stream(temp_path, compression=None) as output:
            for chunk in itertools.chain([first_chunk], chunks):
                output.write(
                    b"".join(
                        serialize(*_build_record(row, timestamp), compress)
                        for row in chunk.to_pylist()
                    )
                )
                record_count += len(chunk)
        filesystem.move(
            temp_path,
            f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}",
        )
        yield pa.record_batch({"records": [record_count]})

    counts = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical page as ``original`` to pages with duplicate payloads, comparing by digest only."""
    page = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    captures = pages.select(page.alias("page"), utf8("html").alias("payload"))
    # WARC records SHA-1 digests, but SHA-1 has known collisions, so deduplicate on SHA-256.
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    joined = split_join(
        hashed, materialize(duplicates.drop("pages")), ["content"], "left"
    )
    return joined.select(
        "page", "original", "payload", F.unhex(F.sha1("payload")).alias("sha1")
    )


def _build_record(row: dict, timestamp: str) -> tuple[dict[str, str | None], bytes]:
    digest = base64.b32encode(row["sha1"]).decode()

    def make_record_id(capture: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((capture['page_id'], capture['url'], digest, timestamp))).urn}>"

    page = row["page"]
    original = row["original"] or row["page"]
    fields = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(row["payload"])
    if page == original:
        return fields, http_header + row["payload"]
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": timestamp,
    }
    return fields | revisit_fields, http_header
