"""Byte-level byte-pair encoding and decoding (Sennrich et al. 2016; Radford et al. 2019) as Spark expressions.

Higher-order functions apply the ranked merges to the bytes of a word, looking up ranks in a literal map. The most
frequent words in the corpus are encoded once and broadcast as a size-bounded lookup table. Rarer words are encoded
inline with the same expression, which is cheaper than a shuffle. Texts and tokens are therefore never shuffled.
"""

from __future__ import annotations

import base64
import json
import sys
from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.functions.arrays import let
from tastebridge.llm.texts import text_or_empty
from tastebridge.llm.vocabulary import Vocabulary
from tastebridge.sources.scratch import materialize

_BUCKET_SHIFT = 5
_SHORT_WORD_BYTES = 32
_MAX_BROADCAST_WORD_BYTES = 4096
_WORDS_PER_BATCH = 1 << 20
_CODE_POINTS_PER_BATCH = 1 << 14
# Number of frequency tiers per doubling of a word's count. Each tier is broadcast in full or not at all.
_TIERS_PER_DOUBLING = 8


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 100 << 20
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row into ``doc_id, ids``, without truncation or special tokens.

    Null and empty texts produce no tokens. Duplicate rows and null ids are preserved, and empty input gives empty
    output. Merges of equal rank are applied leftmost first. ``broadcast_bytes`` caps the size of the broadcast table of
    encoded words and does not affect the result.
    """

    def to_token_ids(word: Column) -> Column:
        return encode_word(word.cast("binary"), vocabulary)

    words = split_words(text_or_empty("text"), vocabulary.split_pattern)
    frequent_df = _select_frequent_words(
        docs_df.select(F.explode(words).alias("word")), broadcast_bytes
    )
    lookup = docs_df.sparkSession.sparkContext.broadcast(
        frequent_df.withColumn("ids", to_token_ids(F.col("word"))).toArrow()
    )

    @F.arrow_udf("array<struct<word: string, following: array<int>>>")
    def lookup_words(texts: pa.Array) -> pa.Array:
        batch_ids = np.cumsum(texts.value_lengths()) // _WORDS_PER_BATCH
        batch_bounds = pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
        )
        return pa.concat_arrays(
            [
                _split_at_unknown_words(texts[start:end], lookup.value)
                for start, end in batch_bounds
            ]
        )

    encoded_runs = F.transform(
        "runs", lambda run: F.concat(to_token_ids(run["word"]), run["following"])
    )
    return docs_df.select("doc_id", lookup_words(words).alias("runs")).select(
        "doc_id", F.flatten(encoded_runs).alias("ids")
    )


def split_words(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern``, extending its letter and number classes to characters newer than the JVM.

    The extra ranges come from Arrow's Unicode tables and apply only to characters the JVM treats as unassigned.
    """
    for category, ranges in _unicode_ranges().items():
        pattern = pattern.replace(category, rf"[{category}[\p{{Cn}}&&[{ranges}]]]")
    return F.regexp_extract_all(text, F.lit(f"(?U){pattern}"), 0)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    return concatenate(ids, vocabulary.pieces)


def concatenate(indexes: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the ``pieces`` at the given indexes, or return null if any index is null or out of range.

    Pieces are cast to strings, which Spark concatenates in linear time without validating their bytes.
    """
    lookup = _literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    all_in_range = (F.size(indexes) == 0) | (F.array_min(indexes) >= 0) & (
        F.array_max(indexes) < len(pieces)
    )
    has_no_null = ~F.array_contains(indexes, -1)
    joined = F.array_join(F.transform(indexes, lambda index: lookup[index]), "")
    return F.when(all_in_range & has_no_null, joined.cast("binary"))


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a binary ``word`` as token ids by merging the lowest-ranked adjacent pair until no merge applies."""
    byte_ids = _literal(
        [vocabulary.ranks[bytes([value])] for value in range(256)], "array<int>"
    )
    lookup_rank = _build_rank_lookup(vocabulary)
    sequential_ranks = vocabulary.overtaken

    def make_state(ids: Column, done: bool) -> Column:
        return F.struct(ids.alias("ids"), F.lit(done).alias("done"))

    def apply_merge(ids: Column, ranks: Column) -> Column:
        min_rank = F.array_min(ranks)
        # Apply all merges of the same rank at once so that a very long word does not need one step per byte.
        should_merge_all = (F.size(ids) > _SHORT_WORD_BYTES) & ~min_rank.isin(
            sequential_ranks
        )
        all_merged = let(min_rank, lambda rank: _merge_all(ids, ranks, rank))
        merged = F.when(should_merge_all, all_merged).otherwise(
            _merge_first(ids, ranks, min_rank)
        )
        return F.when(min_rank.isNull(), make_state(ids, True)).otherwise(
            make_state(merged, False)
        )

    def update_state(state: Column, _: Column) -> Column:
        ids = state["ids"]
        pair_ranks = F.transform(
            ids, lambda left, i: lookup_rank(left, F.get(ids, i + 1))
        )
        return F.when(state["done"], state).otherwise(
            let(pair_ranks, lambda ranks: apply_merge(ids, ranks))
        )

    def run_merges(ids: Column) -> Column:
        return F.aggregate(
            ids, make_state(ids, False), update_state, lambda state: state["ids"]
        )

    characters = F.decode(word, "ISO-8859-1")
    merged_ids = let(
        F.transform(
            F.split(characters, ""), lambda byte: F.get(byte_ids, F.ascii(byte))
        ),
        run_merges,
    )
    whole_word_ids = {
        piece.decode("latin-1"): [rank]
        for piece, rank in vocabulary.whole_words.items()
    }
    return F.coalesce(
        _literal({**whole_word_ids, "": []}, "map<string, array<int>>")[characters],
        merged_ids,
    )


def _merge_first(ids: Column, ranks: Column, rank: Column) -> Column:
    def merge_at(index: Column) -> Column:
        remaining_ids = F.filter(ids, lambda _, i: i != index)
        return F.transform(
            remaining_ids,
            lambda token_id, i: F.when(i == index, ranks[index]).otherwise(token_id),
        )

    return let(F.array_position(ranks, rank).cast("int") - 1, merge_at)


def _merge_all(ids: Column, ranks: Column, rank: Column) -> Column:
    """Merge all non-overlapping pairs of the given ``rank``.

    Candidate pairs are marked 1 in a mask. A left-to-right replace then clears any that overlap the preceding merge.
    """

    def merge_marked(mask: Column) -> Column:
        def is_marked(index: Column) -> Column:
            return mask.substr(index + 2, F.lit(1)) == F.lit(b"1")

        replaced = F.transform(
            ids, lambda token_id, i: F.when(is_marked(i), rank).otherwise(token_id)
        )
        return F.filter(replaced, lambda _, i: ~is_marked(i - 1))

    candidates = F.array_join(
        F.transform(
            ranks, lambda pair_rank: F.when(pair_rank == rank, "1").otherwise("0")
        ),
        "",
    )
    return let(
        F.concat(F.lit("0"), F.replace(candidates, F.lit("11"), F.lit("10"))).cast(
            "binary"
        ),
        merge_marked,
    )


def _build_rank_lookup(vocabulary: Vocabulary) -> Callable[[Column, Column], Column]:
    """Build a function that maps two token ids to their merge rank, or to null if they do not merge.

    Spark map lookups are linear scans, so the map is split into buckets. There are at least as many buckets as ids, so
    the bucket and the left id uniquely determine the right id.
    """
    mask = (1 << len(vocabulary.pieces).bit_length()) - 1
    buckets = [{} for _ in range(mask + 1)]
    for (left, right), rank in vocabulary.merges.items():
        buckets[(left << _BUCKET_SHIFT ^ right) & mask][left] = rank
    maps = _literal(
        [bucket or None for bucket in buckets], "array<map<string, int>>"
    ).cast("array<map<int, int>>")
    return lambda left, right: maps[
        F.shiftleft(left, _BUCKET_SHIFT).bitwiseXOR(right).bitwiseAND(mask)
    ][left]


@cache
def _unicode_ranges() -> dict[str, str]:
    """Return the code point ranges of Unicode letters and numbers, formatted for use in regex character classes."""

    def build_char_batch(start: int) -> pa.Array:
        code_points = np.arange(start, start + _CODE_POINTS_PER_BATCH, dtype="<u4")
        is_surrogate = (code_points >= 0xD800) & (code_points <= 0xDFFF)
        return pa.array(np.where(is_surrogate, 0, code_points).view("<U1"))

    def build_ranges(is_member: Callable[[pa.Array], pa.Array]) -> str:
        batches = map(
            build_char_batch, range(0, sys.maxunicode, _CODE_POINTS_PER_BATCH)
        )
        member_mask = np.concatenate([is_member(batch) for batch in batches])
        boundaries = np.flatnonzero(np.diff(member_mask, prepend=False, append=False))
        return "".join(
            rf"\x{{{start:x}}}-\x{{{end - 1:x}}}"
            for start, end in boundaries.reshape(-1, 2)
        )

    return {
        r"\p{L}": build_ranges(pc.utf8_is_alpha),
        r"\p{N}": build_ranges(pc.utf8_is_numeric),
    }


def _literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _select_frequent_words(words_df: DataFrame, max_bytes: int) -> DataFrame:
    """Select the most frequent distinct words that fit in ``max_bytes``, assuming the worst case of one id per byte."""
    tier = F.floor(F.log2(F.count("*")) * _TIERS_PER_DOUBLING).alias("tier")
    word_tiers_df = materialize(
        words_df.filter(F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
        .groupBy("word")
        .agg(tier)
    )
    tier_sizes = (
        word_tiers_df.groupBy("tier")
        .agg(F.sum(5 * F.octet_length("word") + 8).alias("bytes"))
        .toArrow()
    )
    tier_sizes = tier_sizes.sort_by([("tier", "descending")])
    selected_tiers = (
        tier_sizes["tier"]
        .filter(np.cumsum(tier_sizes["bytes"].to_numpy()) <= max_bytes)
        .to_pylist()
    )
    selected_df = word_tiers_df.filter(F.col("tier").isin(selected_tiers)).select(
        "word"
    )
    return selected_df.repartition(
        words_df.sparkSession.sparkContext.defaultParallelism
    )


def _split_at_unknown_words(texts: pa.Array, lookup: pa.Table) -> pa.Array:
    """Split word lists into runs: a ``word`` missing from ``lookup``, and the ids of the known words ``following`` it.

    The first run of a text may have an empty ``word``.
    """
    words = texts.flatten().dictionary_encode()
    dict_indexes = pc.index_in(lookup["word"], words.dictionary)
    matched_ids = lookup["ids"].filter(dict_indexes.is_valid()).combine_chunks()
    row_indexes = pc.index_in(
        pa.array(np.arange(len(words.dictionary), dtype=np.int32)),
        dict_indexes.drop_null(),
    )
    ids = matched_ids.take(row_indexes).take(words.indices)

    text_starts = np.concatenate([[0], np.cumsum(texts.value_lengths())])
    run_starts = np.union1d(text_starts, np.flatnonzero(ids.is_null()))
    unknown_words = pc.if_else(
        ids.is_null().take(run_starts[:-1]),
        words.take(run_starts[:-1]).dictionary_decode(),
        "",
    )
    following_ids = pa.ListArray.from_arrays(ids.offsets.take(run_starts), ids.values)
    runs = pa.StructArray.from_arrays(
        [unknown_words, following_ids], ["word", "following"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(run_starts, text_starts), runs)
