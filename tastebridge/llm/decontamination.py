"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li 2002).

A mask such as ``111011`` hashes only the words at its ones, so a substitution at a zero does not change the hash.
Training and benchmark hashes are joined, and each hit is then verified by comparing its context word by word.

A size-bounded Bloom filter drops non-matching training hashes in the task that reads the text, before the shuffle. It
has no false negatives. A larger benchmark raises the false positive rate but does not affect the result.
Passages shared by many items, such as instructions, are deduplicated before the join and compared once per hit.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastebridge.llm.bloom import BloomFilter
from tastebridge.llm.selection import DocumentKey
from tastebridge.llm.texts import iter_batches, utf8
from tastebridge.llm.tokens import hash_tokens, mix64
from tastebridge.operators.joins import split_join, tiled_join
from tastebridge.sources.scratch import materialize

# Zero-based offsets of the words that a mask hashes.
Mask = tuple[int, ...]

_SEED_FIELDS = "seed long, position long, text_words long, context array<long>"
_HIT_FIELDS = (
    "position long, passage long, first_word long, last_word long, matches long"
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Settings for finding *overlaps*: spans of up to ``window`` aligned words where at least ``min_matches`` match.

    Items shorter than the window allow the same fraction of mismatches, rounded down: by default none for 4 words,
    one for 5 to 8, and two for 9 to 12. The ``masks`` are validated to detect every full-window overlap, wherever its
    substitutions occur. Additional masks are generated for shorter items as needed.
    """

    masks: tuple[str, ...] = ("111011", "11010101", "1100001011")
    window: int = 13
    min_matches: int = 10

    def __post_init__(self):
        if not all(
            mask.startswith("1") and mask.endswith("1") and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must start and end with 1 and fit the window")
        if missing_masks := self.masks_for(self.window)[len(self.masks) :]:
            raise ValueError(
                f"no mask finds an overlap whose equal words begin at {list(missing_masks[0])}"
            )

    def needed(self, item_words: int) -> int:
        """Return the number of matching words required for an overlap with an item of this length."""
        span = min(item_words, self.window)
        return span - span * (self.window - self.min_matches) // self.window

    def masks_for(self, item_words: int) -> list[Mask]:
        """Return the configured masks that fit an item of this length, plus one for each undetected match pattern."""
        span = min(item_words, self.window)
        eligible_masks = (mask for mask in self.masks if len(mask) <= span)
        masks = [
            tuple(offset for offset, digit in enumerate(mask) if digit == "1")
            for mask in eligible_masks
        ]
        for positions in itertools.combinations(range(span), self.needed(span)):
            if not any(
                all(start + offset in positions for offset in mask)
                for mask in masks
                for start in positions
            ):
                masks.append(
                    tuple(
                        position - positions[0]
                        for position in positions[: self._weight]
                    )
                )
        return masks

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a hit within its window or short item."""
        return self.window - min(self._weight + 1, *map(len, self.masks))

    @property
    def _weight(self) -> int:
        return min(mask.count("1") for mask in self.masks)


def find_benchmark_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all overlaps of full ``doc_id, text`` documents with ``item_id, text`` items, ignoring case and punctuation.

    Returns one row per alignment: ``doc_id``, ``item_id``, the zero-based ``first_word`` and ``last_word`` matched in
    the document, ``item_first_word``, the maximum ``matches`` in any window, and ``item_words``. Items of all lengths
    are searched; filter on ``item_words`` to exclude those too short to distinguish from ordinary prose. Null texts and
    texts with no words never match. Duplicate rows are reported once, null ids are treated as regular ids, and the
    result is empty if either input is empty.
    """
    items_df, masks = _build_item_seeds(benchmark_df, seeds)
    hits_df = materialize(
        _find_verified_hits(docs_df, items_df, masks, seeds)
    ).withColumn("hit", F.struct("doc_id", "position"))
    occurrence = F.struct(
        "item_id", "position", F.col("text_words").alias("item_words")
    )
    occurrences_df = materialize(
        items_df.select("passage", occurrence.alias("place")).distinct()
    )
    offset = (F.col("position") - F.col("place.position")).alias("shift")
    alignments_df = (
        tiled_join(hits_df, occurrences_df, ["passage"], ("hit", "place"))
        .groupBy("doc_id", "place.item_id", "place.item_words", offset)
        .agg(
            F.min("first_word").alias("first_word"),
            *(F.max(name).alias(name) for name in ("last_word", "matches")),
        )
    )
    item_first_word = (F.col("first_word") - F.col("shift")).alias("item_first_word")
    return alignments_df.select(
        "doc_id",
        "item_id",
        "first_word",
        "last_word",
        item_first_word,
        "matches",
        "item_words",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    min_item_words: int = 1,
) -> DataFrame:
    """Drop rows that overlap the benchmark (see :func:`find_benchmark_overlaps`), preserving all columns.

    Rows are never joined to the individual items they match. Increase ``min_item_words`` if the benchmark has short
    items such as "yes", which most documents contain by chance.
    """
    key = DocumentKey()
    return key.drop(
        docs_df,
        _find_verified_hits(
            key.as_id(docs_df),
            *_build_item_seeds(benchmark_df, seeds, min_item_words),
            seeds,
        ),
    )


def _build_item_seeds(
    benchmark_df: DataFrame, seeds: SpacedSeeds, min_words: int = 1
) -> tuple[DataFrame, set[Mask]]:
    """Return the benchmark's seed hashes with their ``needed`` match counts, and the masks its item lengths require.

    Occurrences with the same context and required match count share a ``passage`` key.
    """
    spans_by_mask = defaultdict(list)
    for span in range(1, seeds.window + 1):
        for mask in seeds.masks_for(span):
            spans_by_mask[mask].append(span)
    span = F.least("text_words", F.lit(seeds.window)).cast("int")
    min_matches = F.lit(
        [seeds.needed(num_words) for num_words in range(seeds.window + 1)]
    )[span]
    hashes_df = _compute_seed_hashes(
        benchmark_df, "item_id", seeds, spans_by_mask, padding=1
    ).filter(F.col("text_words") >= min_words)
    items_df = materialize(
        hashes_df.withColumns(
            {"needed": min_matches, "passage": F.xxhash64(min_matches, "context")}
        )
    )
    return items_df, {
        mask
        for (num_words,) in items_df.select(span).distinct().collect()
        for mask in seeds.masks_for(num_words)
    }


def _find_verified_hits(
    docs_df: DataFrame, items_df: DataFrame, masks: set[Mask], seeds: SpacedSeeds
) -> DataFrame:
    """Join document seed hashes to distinct passages and return the hits inside an overlap, with its word range."""
    passages_df = materialize(
        items_df.select(
            "seed", "passage", "needed", F.col("context").alias("wording")
        ).distinct()
    )
    spans_by_mask = dict.fromkeys(masks, range(seeds.window + 1))
    hashes_df = _compute_seed_hashes(
        docs_df,
        "doc_id",
        seeds,
        spans_by_mask,
        padding=0,
        bloom=BloomFilter(passages_df.select("seed")),
    )

    def verify_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in batches:
            is_match = (
                hits["context"].flatten().to_numpy()
                == hits["wording"].flatten().to_numpy()
            )
            is_match = is_match.reshape(-1, seeds.lead + seeds.window)
            first, last, match_counts = _find_matching_spans(
                is_match, hits["needed"].to_numpy(), seeds.window
            )
            context_start = hits["position"].to_numpy() - seeds.lead
            key_cols = {name: hits[name] for name in ("doc_id", "position", "passage")}
            span_cols = {
                "first_word": context_start + first,
                "last_word": context_start + last,
                "matches": match_counts,
            }
            yield pa.record_batch(key_cols | span_cols).filter(match_counts > 0)

    schema = StructType([docs_df.schema["doc_id"], *StructType.fromDDL(_HIT_FIELDS)])
    return split_join(hashes_df.drop("text_words"), passages_df, ["seed"]).mapInArrow(
        verify_hits, schema
    )


def _compute_seed_hashes(
    texts_df: DataFrame,
    id_column: str,
    seeds: SpacedSeeds,
    spans_by_mask: Mapping[Mask, Sequence[int]],
    padding: int,
    bloom: BloomFilter | None = None,
) -> DataFrame:
    """Compute each mask's hash and context words at each position, using ``padding`` for context outside the text.

    A mask applies to a text if the text's word count, capped at the window size, is one of the mask's spans.
    """
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, raw_texts in iter_batches(batch["text"]):
                tokens, lengths = hash_tokens(raw_texts)
                ends = np.cumsum(lengths)
                for mask, spans in spans_by_mask.items():
                    hashes = _compute_mask_hashes(tokens, mask)
                    token_idx = (
                        np.arange(len(hashes))
                        if bloom is None
                        else bloom.passing(hashes)
                    )
                    row = np.searchsorted(ends, token_idx, "right")
                    is_valid = (token_idx + mask[-1] < ends[row]) & np.isin(
                        np.minimum(lengths[row], seeds.window), spans
                    )
                    token_idx = token_idx[is_valid]
                    row = row[is_valid]
                    position = token_idx - (ends - lengths)[row]
                    in_bounds = (position[:, None] + context_offsets >= 0) & (
                        position[:, None] + context_offsets < lengths[row, None]
                    )
                    context = np.where(
                        in_bounds,
                        tokens.view(np.int64).take(
                            token_idx[:, None] + context_offsets, mode="clip"
                        ),
                        padding,
                    )
                    yield pa.record_batch(
                        {
                            id_column: batch[id_column].take(first_row + row),
                            "seed": hashes[token_idx].view(np.int64),
                            "position": position,
                            "text_words": lengths[row],
                            "context": pa.ListArray.from_arrays(
                                np.arange(len(token_idx) + 1) * len(context_offsets),
                                context.ravel(),
                            ),
                        }
                    )

    schema = StructType([texts_df.schema[id_column], *StructType.fromDDL(_SEED_FIELDS)])
    return texts_df.select(id_column, utf8("text").alias("text")).mapInArrow(
        hash_batches, schema
    )


def _compute_mask_hashes(tokens: np.ndarray, mask: Mask) -> np.ndarray:
    """Compute the mask's hash at every token position where the mask fits."""
    count = max(len(tokens) - mask[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for offset, multiplier in zip(
        mask, mix64(np.array(mask, np.uint64) + np.uint64(1)) | np.uint64(1)
    ):
        hashes += tokens[offset : offset + count] * multiplier
    return hashes


def _find_matching_spans(
    is_match: np.ndarray, min_matches: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each row's first and last matching position and its maximum match count in any window.

    Only windows with at least ``min_matches`` matches are considered. The count is 0 if there are none.
    """
    counts = sliding_window_view(is_match, window, axis=1).sum(axis=2)
    counts[counts < min_matches[:, None]] = 0
    covered = np.zeros_like(is_match)
    for start in range(counts.shape[1]):
        covered[:, start : start + window] |= counts[:, start, None] > 0
    covered &= is_match
    return (
        covered.argmax(axis=1),
        is_match.shape[1] - 1 - covered[:, ::-1].argmax(axis=1),
        counts.max(axis=1),
    )
