import hashlib
import random
import struct
from itertools import product

import pytest
import tiktoken
from pyspark.sql import functions as F

from tastebridge.llm import bpe, queries
from tastebridge.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.corpora import (
    sorted_rows,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

SINGLE_BYTES = tuple(bytes([value]) for value in range(256))
TEXTS = [
    None,
    "",
    " ",
    "It's 10:45, and they'll've DON'T   gone.\r\n\r\n\tNext  \n",
    "naïve Ελληνικά 中文文本 ١٢٣ ½ Ⅷ é 👩‍👩‍👧 <|endoftext|>",
    "a  b  c\u0085　 d\x1c\x1f \x00\x0b﻿᠎​ x",
    "=" * 999 + " " * 301 + "a" * 20_001 + "\n" * 77 + "1234567890" * 40,
    prose(1, 300).replace(" ", "").replace(".", ""),
    prose(2, 30_000),
    # Letters and a digit added in Unicode 14 to 16. If misclassified as symbols, their match would include the apostrophe.
    "\u0870's \U00031350'll \U00010d50'd \U00016ac1's",
]


def expected_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def test_round_trip_digests_match_tiktoken_ids_and_original_text(spark, tmp_path):
    encoded = expected_ids(Vocabulary.read("byte_bpe_50k.tiktoken"), TEXTS)
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (struct.pack(f"<{len(ids)}I", *ids), text)
            ),
        )
        for doc_id, (ids, text) in enumerate(
            zip(encoded, ((text or "").encode() for text in TEXTS))
        )
    ]
    assert sorted_rows(
        queries.token_round_trip(
            spark, write_corpus(tmp_path, documents=enumerate(TEXTS))
        )
    ) == sorted_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_encode_handles_edge_cases_regardless_of_broadcast_size(
    broadcast_bytes, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    vocabulary = Vocabulary.read("byte_bpe_multi_50k.tiktoken")
    texts = [*TEXTS[:6], *TEXTS[:6], prose(3, 400)]
    doc_ids = [None, 1, 1, 1, None, 2] * 2 + [3]
    docs = with_conflicting_columns(
        documents(zip(doc_ids, texts)), "word", "ids", "runs", "tier"
    ).repartition(3)
    assert sorted_rows(bpe.encode(docs, vocabulary, broadcast_bytes)) == sorted_rows(
        zip(doc_ids, expected_ids(vocabulary, texts))
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    ranks = Vocabulary(SINGLE_BYTES).ranks
    expected = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary(text)
    (matches,) = (
        documents([(1, text)]).select(bpe.split_words(F.col("text"), pattern)).first()
    )
    assert set(matches) ^ set(bytes(expected).decode()) == set()


@pytest.mark.parametrize("seed", [1, 2])
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
        if rng.random() < 0.7
    ]
    vocabulary = Vocabulary((*SINGLE_BYTES, *rng.sample(tokens, len(tokens)), b"xyz"))
    assert vocabulary.overtaken and vocabulary.whole_words
    texts = [
        "xyz",
        "xyzz",
        *(
            "".join(rng.choices("ab", k=size))
            for size in [*range(1, 120), *[4, 5] * 20]
        ),
    ]
    assert sorted_rows(
        bpe.encode(documents(enumerate(texts)), vocabulary)
    ) == sorted_rows(enumerate(expected_ids(vocabulary, texts)))


def test_decode_preserves_invalid_utf8_and_returns_null_for_unknown_ids():
    df = make_df(
        enumerate([[0xC3], [0xC3, 0xA9], [], None, [1, None], [256], [-1]]),
        "doc_id INT, ids ARRAY<INT>",
    )
    decoded = df.orderBy("doc_id").select(
        bpe.decode(F.col("ids"), Vocabulary(SINGLE_BYTES))
    )
    assert [row[0] for row in decoded.collect()] == [
        b"\xc3",
        "é".encode(),
        b"",
        None,
        None,
        None,
        None,
    ]


def test_encode_handles_empty_corpus_and_empty_text():
    assert bpe.encode(documents([]), Vocabulary(SINGLE_BYTES)).collect() == []
    assert sorted_rows(
        bpe.encode(documents([(1, None), (2, "")]), Vocabulary(SINGLE_BYTES))
    ) == [(1, []), (2, [])]


def test_rejects_incomplete_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="256 single bytes"):
        Vocabulary(SINGLE_BYTES[1:])
    (tmp_path / "gap.tiktoken").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        Vocabulary.read("gap.tiktoken", str(tmp_path))
