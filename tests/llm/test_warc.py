import base64
import gzip
import hashlib
import random
import re
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tastebridge.llm import queries
from tastebridge.llm.warc_pages import extract_html_pages, decode_payload
from tastebridge.llm.warc_reader import read_warc
from tastebridge.llm.warc_records import serialize
from tastebridge.llm.warc_writer import write_warc
from tests.llm.corpora import (
    PAGES,
    sorted_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

# A well-formed synthetic record to embed in the payloads of other records.
DECOY = serialize(
    {"WARC-Type": "response", "WARC-Target-URI": "decoy"},
    b"not a real record",
    compress=False,
)


def make_resource_record(payload: bytes, compress: bool = False) -> bytes:
    return serialize({"WARC-Type": "resource"}, payload, compress)


def test_round_trip_reports_every_page(spark, tmp_path):
    long_page = prose(1, 300_000)
    pages = [(5, "a", "é😀"), (3, None, "é😀"), (9, "b\r\nWARC-Type: x", "é😀")]
    pages += [(7, "c", None), (8, "d" * 50_000, "")]
    pages += [
        (1, "e", long_page),
        (2, "f", DECOY.decode() * 3),
        (2, "f", DECOY.decode() * 3),
        (None, "g", long_page),
    ]
    original_ids = {5: 3, 9: 3, 8: 7, None: 1}

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )

    result_df = queries.warc_round_trip(spark, write_corpus(tmp_path, pages=pages))
    assert sorted_rows(result_df) == sorted_rows(
        make_expected_row(*page) for page in pages
    )


@pytest.mark.parametrize("range_bytes", [61, 1 << 20])
@pytest.mark.parametrize("compress", [False, True])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compress, range_bytes):
    # One embedded record ends at the same offset as its enclosing record, so its chain merges into the real one.
    embedded = gzip.compress(DECOY) if compress else DECOY
    payloads = [
        embedded * 5,
        b"",
        b"WARC/1.1\r\n" * 9,
        b"x" + embedded + DECOY[:-4],
        bytes(range(256)),
        embedded,
    ]
    records = [
        (
            zlib.compress(make_resource_record(payload), 0, 31)
            if compress
            else make_resource_record(payload)
        )
        for payload in payloads
    ]
    (tmp_path / "a b%20.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [row.payload for row in rows] == payloads
    assert [row.offset for row in rows] == [
        sum(map(len, records[:i])) for i in range(len(records))
    ]


def test_record_chain_matches_sequential_read(spark, tmp_path):
    rng = random.Random(1)
    records = [DECOY]
    for _ in range(60):
        embedded_records = (
            record[: rng.choice([None, -4, 30])]
            for record in rng.choices(records[:9], k=rng.randrange(3))
        )
        records.append(make_resource_record(b"".join(embedded_records)))
    content = b"".join(records)
    (tmp_path / "nested.warc").write_bytes(content)
    expected, offset = [], 0
    while offset < len(content):
        body_start = content.index(b"\r\n\r\n", offset) + 4
        body_end = body_start + int(
            re.search(rb"Content-Length: (\d+)", content[offset:body_start])[1]
        )
        expected.append((offset, content[body_start:body_end]))
        offset = body_end + 4
    assert sorted_rows(
        read_warc(spark, str(tmp_path), range_bytes=700).select("offset", "payload")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path, compress):
    complete_record = make_resource_record(b"first", compress)
    (tmp_path / "cut.warc").write_bytes(
        complete_record + make_resource_record(DECOY * 3, compress)[:-9]
    )
    with pytest.raises(
        ValueError, match=f"no valid record at byte {len(complete_record)} "
    ):
        read_warc(spark, str(tmp_path))
    assert [
        row.payload for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == [b"first"]


def test_writes_standard_warc_without_deduplicating_small_payloads(spark, tmp_path):
    rows = [
        (1, "u1", "tiny"),
        (2, "u2", "tiny"),
        (3, "u3", "large enough"),
        (4, "u4", "large enough"),
    ]
    pages_df = with_conflicting_columns(
        make_df(rows, PAGES), "payload", "page", "original"
    ).coalesce(1)
    assert (
        write_warc(
            pages_df,
            str(tmp_path),
            min_revisit_bytes=5,
            date=datetime(2025, 1, 2, tzinfo=UTC),
        )
        == 4
    )
    (file,) = tmp_path.iterdir()
    content = gzip.decompress(file.read_bytes())
    assert file.name.endswith(".warc.gz") and content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert (content.count(b"tiny\r\n\r\n"), content.count(b"large enough")) == (2, 1)
    fields = {row.url: row.fields for row in read_warc(spark, str(tmp_path)).collect()}
    assert fields["u4"]["warc-refers-to"] == fields["u3"]["warc-record-id"]
    assert fields["u4"]["warc-date"] == "2025-01-02T00:00:00Z"
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.warc_round_trip(spark, write_corpus(tmp_path)).collect() == []


def test_page_round_trip_resolves_revisit_records(spark, tmp_path):
    pages = [
        (1, "a", "<meta charset=koi8-r>é😀"),
        (2, "b", "<meta charset=koi8-r>é😀"),
        (3, None, ""),
        (4, "d", ""),
    ]
    assert extract_html_pages(read_warc(spark, tmp_path)).collect() == []
    write_warc(make_df(pages, PAGES), tmp_path)
    assert sorted_rows(extract_html_pages(read_warc(spark, tmp_path))) == [
        (str(page_id), *rest) for page_id, *rest in pages
    ]


def test_third_party_captures_are_dechunked_decompressed_and_decoded(spark, tmp_path):
    """The captures are synthetic, and some have deliberately malformed bodies."""
    compressed = gzip.compress("“café”".encode("cp1252"))
    chunked = b"5;x=1\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\nContent-Type: text/html; charset=ISO-8859-1"
    captures = [
        ("response", "wire", "A", f"200 OK\r\n{encoding_headers}", chunked),
        ("revisit", "by digest", "A", "200 OK", b""),
        ("revisit", "lost", "Z", "200 OK", b""),
        (
            "response",
            "meta",
            "B",
            "200 OK\r\nContent-Type: text/html; charset=none",
            b"<meta charset='koi8-r'>\xd1",
        ),
        ("response", "joined", "C", "200 OK\r\nTransfer-Encoding: chunked", b"<p>\xff"),
        ("response", "broken", "D", "200 OK\r\nContent-Encoding: gzip", b"not gzip"),
        ("response", "missing", "E", "404 Not Found", b"<p>"),
        ("response", "image", "F", "200 OK\r\nContent-Type: image/png", b"PNG"),
    ]
    with open(tmp_path / "crawl.warc", "wb") as archive:
        for record_type, url, digest, head, body in captures:
            fields = {
                "WARC-Type": record_type,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": digest,
            }
            message = f"HTTP/1.1 {head}\r\n\r\n".encode() + body
            archive.write(
                serialize(
                    fields | {"Content-Type": "application/http"},
                    message,
                    compress=False,
                )
            )
    assert dict(
        extract_html_pages(read_warc(spark, tmp_path)).select("url", "html").collect()
    ) == {
        "wire": "“café”",
        "by digest": "“café”",
        "lost": None,
        "meta": "<meta charset='koi8-r'>я",
        "joined": "<p>\ufffd",
        "broken": None,
    }


@pytest.mark.parametrize(
    "encoding, compress",
    {
        "x-gzip": gzip.compress,
        "deflate": zlib.compress,
        "Deflate": lambda body: zlib.compress(body, wbits=-15),
        "br": lambda body: pa.compress(body, "brotli", asbytes=True),
        "zstd": lambda body: pa.compress(body, "zstd", asbytes=True),
        "gzip, br": lambda body: pa.compress(
            gzip.compress(body), "brotli", asbytes=True
        ),
    }.items(),
)
def test_decodes_supported_content_encodings(encoding, compress):
    page = f"<p>é {prose(1, 50_000)}</p>"
    assert decode_payload(compress(page.encode()), content_encoding=encoding) == page
    assert decode_payload(b"", content_encoding=encoding) == ""
    # Synthetic bytes that are invalid in every supported format.
    assert decode_payload(b"\xff" * 40, content_encoding=encoding) is None
    with pytest.raises(OverflowError, match="max_page_bytes"):
        decode_payload(
            compress(page.encode()), content_encoding=encoding, max_page_bytes=len(page)
        )


@pytest.mark.parametrize("encoding", ["none", "UTF-8", "identity"])
def test_unknown_content_encoding_is_treated_as_uncompressed(encoding):
    assert decode_payload("<p>é".encode(), content_encoding=encoding) == "<p>é"
