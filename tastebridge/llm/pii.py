"""Detect and redact PII with regex patterns and a character-level BiLSTM-CRF.

The patterns match standard formats. The tagger processes every character and adds what they cannot express: national
phone numbers, obfuscated addresses, IPv6, concatenated values, keys and passwords. Texts are split into overlapping
windows, so that compute and memory per window do not depend on text length. Each window is decoded independently, and
overlapping candidate spans are then resolved across the whole text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebridge.llm.pii_examples import generate_synthetic_examples
from tastebridge.llm.pii_patterns import (
    BASE_KINDS,
    base_spans,
    resolve_kind,
    is_false_positive,
    strip_leading_context,
)
from tastebridge.llm.selection import sample_training_rows
from tastebridge.llm.tagger import (
    OUTSIDE,
    PADDING,
    Example,
    Span,
    Tagger,
    TrainingConfig,
    encode,
    train,
)
from tastebridge.llm.texts import decode_utf8, map_text_batches, text_or_empty
from tastebridge.sources.tables import StoredBundle

_WINDOWS_PER_STEP = 768
_PASSAGE_CHARS = 300
_LABELLED_CHARS = 1000
_SPANS = "array<struct<kind: string, start: long, end: long, base: boolean>>"


class CandidateSpan(NamedTuple):
    """A span decoded from one window, with the mean margin of its tags as the confidence."""

    span: Span
    confidence: float


@dataclass(frozen=True)
class Detector:
    """A PII detector that runs a tagger over sliding windows of ``window`` characters, overlapping by ``overlap``."""

    tagger: Tagger
    window: int = 384
    overlap: int = 48

    def __post_init__(self):
        if not 0 < self.overlap < self.window:
            raise ValueError("the overlap must be positive and shorter than the window")

    def find(self, texts: Sequence[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield, for each text, the pattern spans and the tagger spans that do not overlap them."""
        candidates = self._proposals(texts)
        for text_idx, text in enumerate(texts):
            pattern_spans = base_spans(text)
            yield pattern_spans, (
                resolve_overlapping_spans(text, candidates[text_idx], pattern_spans)
                if text_idx in candidates
                else []
            )

    def _proposals(self, texts: Sequence[str]) -> dict[int, list[CandidateSpan]]:
        """Return candidate spans by text index. Windows never cross texts, so results do not depend on batching."""
        stride = self.window - self.overlap
        window_counts = np.array(
            [len(range(0, max(len(text) - self.overlap, 1), stride)) for text in texts]
        )
        text_bounds = np.cumsum([0, *(window_counts * stride + self.overlap)])
        symbols = np.full(text_bounds[-1], PADDING, np.uint8)
        for text, start in zip(texts, text_bounds):
            symbols[start : start + len(text)] = encode(text)
        text_indexes = np.repeat(np.arange(len(texts)), window_counts)
        offsets = (
            np.arange(len(text_indexes)) - np.searchsorted(text_indexes, text_indexes)
        ) * stride
        windows = sliding_window_view(symbols, self.window)

        candidates = defaultdict(list)
        for batch in np.array_split(
            np.arange(len(text_indexes)), -(-len(text_indexes) // _WINDOWS_PER_STEP)
        ):
            tags, margins = self.tagger.decode(
                windows[text_bounds[text_indexes[batch]] + offsets[batch]].T.copy()
            )
            for column in np.flatnonzero(tags.any(axis=0)):
                text_idx = int(text_indexes[batch[column]])
                offset = int(offsets[batch[column]])
                for kind, start, end in _decode_tag_spans(
                    tags[: len(texts[text_idx]) - offset, column]
                ):
                    span = Span(self.tagger.kinds[kind], offset + start, offset + end)
                    candidates[text_idx].append(
                        CandidateSpan(span, float(margins[start:end, column].mean()))
                    )
        return candidates


def _decode_tag_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield the kind index, start and end of each span. The first span may have started before the window."""
    boundaries = np.flatnonzero(
        (tags == OUTSIDE) | (tags % 2 == 1) | (np.arange(len(tags)) == 0)
    )
    ends = np.append(boundaries[1:], len(tags))
    for index in np.flatnonzero(tags[boundaries]):
        yield (int(tags[boundaries[index]]) - 1) // 2, int(boundaries[index]), int(
            ends[index]
        )


def resolve_overlapping_spans(
    text: str, candidates: Sequence[CandidateSpan], fixed: Sequence[Span] = ()
) -> list[Span]:
    """Select the valid spans with the highest total confidence that overlap neither each other nor ``fixed``.

    The union of overlapping candidates of the same kind is also considered, which recovers values split across windows.
    Selection uses weighted interval scheduling, with each character contributing its span's confidence. Ties go to the
    set that ends first.
    """
    merged = []
    for span, confidence in sorted(candidates):
        if (
            merged
            and span.kind == merged[-1].span.kind
            and span.start < merged[-1].span.end
        ):
            last = merged.pop()
            span, confidence = last.span._replace(
                end=max(last.span.end, span.end)
            ), max(last.confidence, confidence)
        merged.append(CandidateSpan(span, confidence))
    fixed_mask = np.zeros(len(text), bool)
    for _, start, end in fixed:
        fixed_mask[start:end] = True
    word_boundaries = _find_word_boundaries(text)
    by_confidence = sorted(
        {*candidates, *merged}, key=lambda candidate: candidate.confidence
    )
    snapped = {
        _snap_to_word_boundaries(text, span, word_boundaries): confidence
        for span, confidence in by_confidence
    }
    intervals = sorted(
        (end, start, kind, (end - start) * float(np.logaddexp(0, confidence)))
        for (predicted_kind, start, end), confidence in snapped.items()
        if start < end
        and not fixed_mask[start:end].any()
        and (kind := resolve_kind(predicted_kind, text[start:end]))
        if not is_false_positive(text, Span(kind, start, end))
    )

    ends = [interval[0] for interval in intervals]
    best_totals = [0.0]
    for _, start, _, weight in intervals:
        best_totals.append(
            max(best_totals[-1], best_totals[bisect_right(ends, start)] + weight)
        )
    selected, num_remaining = [], len(intervals)
    while num_remaining:
        end, start, kind, _ = intervals[num_remaining - 1]
        if best_totals[num_remaining] > best_totals[num_remaining - 1]:
            selected.append(Span(kind, start, end))
            num_remaining = bisect_right(ends, start)
        else:
            num_remaining -= 1
    return selected[::-1]


def _find_word_boundaries(text: str) -> np.ndarray:
    """Return the offsets in the text that are not between two alphanumeric characters."""
    in_word = np.char.isalnum(np.frombuffer(f" {text} ".encode("utf-32-le"), "<U1"))
    return np.flatnonzero(~(in_word[:-1] & in_word[1:]))


def _snap_to_word_boundaries(text: str, span: Span, edges: np.ndarray) -> Span:
    """Trim the span, then extend any endpoint that falls inside a word to the enclosing boundary in ``edges``."""
    value = strip_leading_context(span.kind, text[span.start : span.end])
    start = span.end - len(value)
    end = start + len(value.strip())
    if start < end:
        start, end = edges[
            [edges.searchsorted(start, "right") - 1, edges.searchsorted(end)]
        ].tolist()
    return Span(span.kind, start, end)


def fit_detector(
    labelled_docs: DataFrame,
    max_examples: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> Detector:
    """Train on rows of ``text`` and ``spans``, an array of ``kind, start, end``; incomplete spans are skipped.

    Texts are split into 1,000-character passages, of which at most ``max_examples`` are sampled.
    """
    chunks = F.regexp_extract_all(
        text_or_empty("text"), F.lit(f"(?s).{{1,{_LABELLED_CHARS}}}"), 0
    )
    offset = F.col("number").cast("long") * _LABELLED_CHARS

    def overlaps_passage(span: Column) -> Column:
        return (
            span["kind"].isNotNull()
            & (span["end"] > offset)
            & (span["start"] < offset + _LABELLED_CHARS)
        )

    def shift_span(span: Column) -> Column:
        return F.struct(
            span["kind"],
            F.greatest(span["start"] - offset, F.lit(0)),
            span["end"] - offset,
        )

    chunked_docs = labelled_docs.select(
        "spans", F.posexplode(chunks).alias("number", "text")
    )
    passages = chunked_docs.select(
        "text",
        F.transform(F.filter("spans", overlaps_passage), shift_span).alias("spans"),
    )
    sample = sample_training_rows(passages, max_examples).collect()
    return Detector(
        train(
            [
                Example(text, [Span(*span) for span in spans or ()])
                for text, spans in sample
            ],
            training,
        )
    )


def bootstrap_detector(
    docs: DataFrame,
    max_examples: int = 4000,
    training: TrainingConfig = TrainingConfig(),
) -> Detector:
    """Train without labels, on synthetic values inserted into passages from at most ``max_examples`` documents."""
    text = text_or_empty("text")
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _PASSAGE_CHARS // 2, F.lit(1)))
        + 1
    )
    excerpts = docs.select(
        "doc_id",
        F.substring(text, start, _PASSAGE_CHARS).cast("binary").alias("passage"),
    )
    passages = sorted(
        decode_utf8(row.passage)
        for row in sample_training_rows(excerpts, max_examples).collect()
    )
    return Detector(
        train(
            generate_synthetic_examples(passages, max_examples, training.seed), training
        )
    )


def save_detector(spark: SparkSession, detector: Detector, path: str) -> None:
    """Publish a detector to ``path``, replacing any existing one, so that later runs redact consistently."""
    tagger = detector.tagger
    window_config = {"window": detector.window, "overlap": detector.overlap}
    weights = [array.tolist() for array in tagger.weights]
    StoredBundle(spark, path).replace(
        {}, kinds=tagger.kinds, weights=weights, **window_config
    )


def load_detector(spark: SparkSession, path: str) -> Detector:
    """Load the latest detector from ``path``. Raises ``NotPublishedError`` if there is none."""
    _, metadata = StoredBundle(spark, path).read()
    weights = [np.array(values, np.float32) for values in metadata["weights"]]
    return Detector(
        Tagger(tuple(metadata["kinds"]), *weights),
        metadata["window"],
        metadata["overlap"],
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Detect PII in each ``doc_id, text`` row, regardless of text length, and return ``doc_id, spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base`` flag for pattern matches.
    Spans are ordered by kind (email, ip, card, phone, then others by name) and start. Null and empty texts have none.
    Each input row produces one output row, including duplicates and null ids. Empty input gives an empty result.
    """

    def sort_key(span: tuple) -> tuple:
        return (*BASE_KINDS, span[0]).index(span[0]), span

    def detect_batch(batch: list[bytes]) -> Iterator[list[tuple]]:
        for pattern_spans, tagger_spans in detector.find(
            [decode_utf8(raw) for raw in batch]
        ):
            yield sorted(
                [(*span, True) for span in pattern_spans]
                + [(*span, False) for span in tagger_spans],
                key=sort_key,
            )

    return docs.select(
        "doc_id", map_text_batches(detect_batch, "text", _SPANS).alias("spans")
    )


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans become one placeholder, named after the first. Texts without spans, null included, are unchanged.
    """

    def redact_batch(batch: list[bytes]) -> Iterator[str | None]:
        texts = [decode_utf8(raw) for raw in batch]
        for text, (pattern_spans, tagger_spans) in zip(texts, detector.find(texts)):
            yield (
                _redact_spans(text, pattern_spans + tagger_spans)
                if pattern_spans or tagger_spans
                else None
            )

    return docs.withColumn(
        "text", F.coalesce(map_text_batches(redact_batch, "text", "string"), "text")
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
