"""All addresses, numbers and keys in these tests are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pytest

from tastebridge.llm import pii, queries
from tastebridge.llm.pii import (
    CandidateSpan,
    find_personal_data,
    fit_detector,
    resolve_overlapping_spans,
    redact_personal_data,
)
from tastebridge.llm.pii_examples import generate_synthetic_examples, fill_template
from tastebridge.llm.pii_patterns import base_spans, is_false_positive
from tastebridge.llm.tagger import Span, Tagger, TrainingConfig, encode, viterbi
from tests.llm.corpora import (
    sorted_rows,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Formats absent from the training examples; those under None are not PII.
UNSEEN_FORMATS = {
    "phone": [
        "({9:3}) {9:3} {9:4}",
        "{9:3} {9:3}-{9:4}",
        "0{9:3} {9:6}",
        "1-{9:3}-{9:3}-{9:4}",
        "(020) {9:4} {9:4}",
    ],
    "email": [
        "{a:5} (at) {a:6} (dot) com",
        "{a:3}_{a:5}[at]{a:6}.net",
        "{a:5} AT {a:6}.org",
    ],
    "ip": ["fe80::{x:4}:{x:4}:{x:4}:{x:4}", "10.{9:2}.{9:2}[.]{9:2}"],
    "secret": ["sk-{w:32}", "{a:4}-{9:12}-{w:24}", "{w:48}"],
    None: [
        "ISBN 978-{9:1}-{9:3}-{9:5}-X",
        "order #{9:10}",
        "{9:2}.{9:6}, {9:2}.{9:6}",
        "2024-03-1{9:1}T10:3{9:1}:00Z",
        "#{x:6}",
        "CVE-20{9:2}-{9:5}",
        "md5 {x:32}",
        "getUtf{9:1}StringLength",
        "1 {9:3} {9:3} {9:3}",
        "IMG_{9:8}.jpg",
    ],
}
DIGEST = "9fceb02d0ae598e95dc970b74767f19372d61af8"
UUID = "123e4567-e89b-12d3-a456-426614174000"


def spans_by_hand(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "card":
            doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
            return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def path_scores(tagger: Tagger, symbols: np.ndarray) -> dict[tuple, float]:
    emissions = tagger.emissions(symbols)[:, :, 0]
    transitions = tagger.transitions
    paths = itertools.product(range(emissions.shape[1]), repeat=len(emissions))
    return {
        path: emissions[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


@pytest.fixture(scope="module")
def detector(spark):
    return pii.bootstrap_detector(
        documents([(None, None), *((doc_id, prose(doc_id)) for doc_id in range(200))])
    )


def test_base_spans_match_reference_patterns():
    rng = random.Random(4)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "+",
        "-",
        " ",
        "(",
        "é",
        "0",
        "25",
        "256",
        "1.2",
        "12345",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    assert {span.kind for text in texts for span in base_spans(text)} == set(
        PLAIN_PATTERNS
    )
    assert list(map(base_spans, texts)) == list(map(spans_by_hand, texts))


def test_patterns_handle_very_long_character_runs():
    text = "a" * 300_000 + " @ " + "0" * 300_000 + ".1.2.3 + " + "7" * 300_000
    assert [span.kind for span in base_spans(text)] == ["ip"]


def test_gradients_match_finite_differences_of_brute_force_loss():
    untrained = Tagger.untrained(
        ["kind"], TrainingConfig(embedding_size=3, hidden_size=2)
    )
    tagger = Tagger(
        untrained.kinds, *(weight.astype(np.float64) for weight in untrained.weights)
    )
    symbols = encode("a1@b")[:, None]
    true_tags = (0, 1, 2, 0)

    def compute_loss() -> float:
        scores = path_scores(tagger, symbols)
        return np.logaddexp.reduce(list(scores.values())) - scores[true_tags]

    for weight, gradient in zip(
        tagger.weights, tagger.gradients(symbols, np.array(true_tags)[:, None])
    ):
        step = np.random.default_rng(0).normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
    scores = path_scores(tagger, symbols)
    assert tuple(tagger.decode(symbols)[0][:, 0]) == max(scores, key=scores.get)


def test_decoding_with_window_pruning_matches_full_viterbi(detector):
    tagger = detector.tagger
    text = " ".join(
        f"{example.text} {prose(1, 20)}"
        for example in generate_synthetic_examples([prose(1)], 200, seed=9)
    )
    symbols = encode(text[:30_000]).reshape(-1, 30).T
    tags = tagger.decode(symbols)[0]
    assert 0.2 < tags.any(axis=0).mean() < 0.8
    assert np.array_equal(tags, viterbi(tagger.emissions(symbols), tagger.transitions))


def test_detector_outperforms_regex_baseline_on_held_out_spans(detector):
    examples = generate_synthetic_examples(
        [prose(seed) for seed in range(500, 600)], 300, seed=77
    )
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    detected = list(detector.find([example.text for example in examples]))
    base, added = (
        {
            (i, span)
            for i, span_lists in enumerate(detected)
            for span in span_lists[stage]
        }
        for stage in (0, 1)
    )
    assert len(base & expected) < 0.5 * len(expected)
    assert len((base | added) & expected) > 0.93 * len(expected)
    assert len(added & expected) > 0.97 * len(added)


def test_detects_no_spans_in_clean_text(detector):
    texts = [
        *map(prose, range(1000, 1300)),
        "Sold for $1,250.00 on 2024-03-15 at 10:30, version 3.2.1. NO REFUNDS!!",
    ]
    assert not any(base or added for base, added in detector.find(texts))


def test_detector_generalizes_to_unseen_formats(detector):
    rng, texts, expected = random.Random(5), [], set()
    cases = [
        (kind, template)
        for kind, templates in UNSEEN_FORMATS.items()
        for template in templates
    ]
    for i, (kind, template) in enumerate(cases * 20):
        prefix = prose(i, 6)
        value = fill_template(template, rng)
        texts.append(f"{prefix} {value} {prose(-i, 6)}")
        if kind:
            expected.add((i, Span(kind, len(prefix) + 1, len(prefix) + 1 + len(value))))
    detected = {
        (i, span)
        for i, (base, added) in enumerate(detector.find(texts))
        for span in base + added
    }
    assert len(detected & expected) > 0.75 * len(expected)
    assert len(detected & expected) > 0.75 * len(detected)


def test_redacts_national_phones_and_obfuscated_emails_but_not_digests_or_identifiers(
    detector,
):
    non_pii = [
        f"commit {DIGEST}",
        DIGEST,
        UUID,
        "Base64EncoderFactory2",
        "MEET AT NOON",
    ]
    redactions = {
        "020 7946 0958": "[PHONE]",
        "jo AT example DOT com": "[EMAIL]",
        f"key: {DIGEST}": "key: [SECRET]",
    }
    rows, expected = (
        [
            (doc_id, f"See {value} for that.")
            for doc_id, value in enumerate([*non_pii, *values])
        ]
        for values in (redactions, redactions.values())
    )
    assert sorted_rows(redact_personal_data(documents(rows), detector)) == sorted_rows(
        documents(expected)
    )


@pytest.mark.parametrize(
    "before, value, harmless",
    [
        ('"sha1": "', DIGEST, True),
        ('x = "', DIGEST, False),
        ("Authorization: ", DIGEST, False),
        ("the author of ", DIGEST, True),
        ("", DIGEST[1:], False),
        (UUID[:24], UUID[24:], True),
        ("API_KEY=", UUID, False),
        ("", "parse_utf8_header", True),
        ("password: ", "CorrectHorse42Battery", False),
        ("", "sk_abd12efq34hij5kl", False),
    ],
)
def test_secret_false_positive_check_uses_preceding_context(before, value, harmless):
    assert (
        is_false_positive(
            before + value, Span("secret", len(before), len(before + value))
        )
        == harmless
    )


def test_detects_full_span_longer_than_overlap_across_window_boundaries(detector):
    key = "9f84c612aa5cba46ca3c094d17c405b9dbbd8819"
    texts = [f'{prose(1)[:start]} "{key}" {prose(2, 10)}' for start in range(20, 90)]
    detected = [
        added for _, added in replace(detector, window=64, overlap=24).find(texts)
    ]
    assert detected == [
        [Span("secret", start + 2, start + 42)] for start in range(20, 90)
    ]


def test_overlap_resolution_maximizes_total_score():
    text = "aaaa bbbb cccc dddd"
    middle = Span("y", 5, 14)
    left = Span("x", 0, 9)
    right = Span("z", 10, 19)
    candidates = [
        CandidateSpan(middle, 9.0),
        CandidateSpan(left, 6.0),
        CandidateSpan(right, 6.0),
    ]
    assert resolve_overlapping_spans(text, candidates) == [left, right]
    assert resolve_overlapping_spans(text, candidates, fixed=[Span("ip", 0, 2)]) == [
        middle
    ]


def test_partial_candidates_in_very_long_key_resolve_to_one_full_span():
    text = f"é {'a1' * 500_000}, b"
    candidates = [
        CandidateSpan(Span("secret", start, start + 20), 5.0)
        for start in range(1000, 900_000, 100)
    ]
    assert resolve_overlapping_spans(text, candidates) == [Span("secret", 2, 1_000_002)]


def test_query_reports_code_point_offsets_counts_and_digest(
    spark, tmp_path, detector, monkeypatch
):
    monkeypatch.setattr(pii, "bootstrap_detector", lambda docs: detector)
    mixed_text = "😀 call +1 (212) 555-0199 or (212) 555-0123, mail jo.7@mail.example.com from 10.0.0.255 today"
    texts = [None, "", mixed_text, f"{prose(1, 200_000)} 4111 1111 1111 1111"]
    result = collect_by_id(
        queries.personal_data(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        spans = spans_by_hand(text or "")
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PLAIN_PATTERNS]
        added = ",phone:28:42" if text is mixed_text else ""
        assert result[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized + added,
        )


def test_redaction_preserves_all_rows_and_columns(detector):
    pii_text = "write to kim [at] lomine [dot] org or pay with 4111-1111-1111-1111."
    rows = [
        (1, pii_text),
        (1, pii_text),
        (None, "1.2.3.4@example.org!"),
        (2, None),
        (3, ""),
        (4, prose(1)),
    ]
    redacted = [(1, "write to [EMAIL] or pay with [CARD].")] * 2 + [
        (None, "[EMAIL]!"),
        *rows[3:],
    ]
    result = redact_personal_data(
        with_conflicting_columns(documents(rows), "spans"), detector
    )
    assert sorted_rows(result) == sorted_rows(
        with_conflicting_columns(documents(redacted), "spans")
    )
    assert (
        find_personal_data(
            with_conflicting_columns(documents([]), "spans"), detector
        ).collect()
        == []
    )


def test_learns_new_entity_type_from_labelled_spans():
    def make_example(seed: int) -> tuple:
        prefix, badge = prose(seed, 5), f"B#{random.Random(seed).randrange(10**4):04d}"
        return f"{prefix} {badge} {prose(-seed, 4)}", [
            ("badge", len(prefix) + 1, len(prefix) + 7)
        ]

    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    labelled_df = make_df(
        [(None, None), ("x", [None]), *map(make_example, range(300))], schema
    )
    fitted_detector = fit_detector(
        labelled_df, max_examples=200, training=TrainingConfig(steps=60)
    )
    text, spans = make_example(999)
    assert list(fitted_detector.find([text])) == [([], spans)]


def test_long_labelled_texts_are_sampled_as_passages_with_aligned_spans(monkeypatch):
    monkeypatch.setattr(pii, "train", lambda examples, training: examples)
    line = "é😀\n" * 15 + "B#123"
    spans = [("badge", start + 45, start + 50) for start in range(0, 50 * 2000, 50)] + [
        ("badge", None, 3)
    ]
    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    examples = fit_detector(
        make_df([(line * 2000, spans)], schema), max_examples=7
    ).tagger
    assert [
        [text[start:end] for _, start, end in spans] for text, spans in examples
    ] == [["B#123"] * 20] * 7


def test_detector_save_load_round_trip_is_exact(spark, tmp_path):
    saved = pii.Detector(
        Tagger.untrained(["email", "phone"], TrainingConfig()), window=100, overlap=20
    )
    pii.save_detector(spark, saved, tmp_path)
    loaded = pii.load_detector(spark, tmp_path)
    assert (loaded.tagger.kinds, loaded.window, loaded.overlap) == (
        ("email", "phone"),
        100,
        20,
    )
    symbols = encode(prose(1))[:, None]
    assert np.array_equal(
        loaded.tagger.emissions(symbols), saved.tagger.emissions(symbols)
    )
