"""Score documents by cross-entropy difference (Moore and Lewis 2010).

Two n-gram models are built, one on the target documents and one on the full corpus. They use the same order, smoothing
and vocabulary (every token in the corpus), and background counts are scaled to the size of the target. Scoring is
leave-one-out: a document's own n-grams are excluded from both models so that they do not bias its score.

The models grow with the corpus and are never collected. The corpus is stored as blocks of tokens. Each block sends its
pre-aggregated n-gram counts to the shards that own those n-grams and receives their global counts. An n-gram therefore
costs one entry per block regardless of its frequency. Global counts are routed to the buckets that hold the blocks, so
tokens are never shuffled. Each shard also reports its distinct n-gram count, which blocks sum into the vocabulary size.

With millions of blocks and shards, requests would shrink to single n-grams, and the shard owning a hot key would get a
request from every block. At that scale, requests go through relays that each merge a few thousand senders' requests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tastebridge.llm.texts import iter_batches, utf8
from tastebridge.llm.tokens import hash_tokens, mix64
from tastebridge.operators.joins import MAX_TASKS
from tastebridge.sources.buckets import MAX_BUCKETS, materialize_bucketed
from tastebridge.sources.scratch import materialize

_START, _END = np.uint64(1), np.uint64(2)
_REQUESTS = "n int, shard long, block long, keys binary, counts binary"
_REPLIES = "n int, shard long, block long, totals binary, owned long"
_SCORES = "n_tokens long, target_loss double, background_loss double, score double"
# A stack groups up to two consecutive blocks from one task. It is stored as one file and scored as one group.
_STACK = "block DIV 2 AS stack"
_BYTES_PER_TOKEN = 4
_INBOXES_PER_TASK = 2


@dataclass(frozen=True)
class NgramModels:
    """``p(w | h) = (c(h w) + backoff_weight * p(w | shorter h)) / (c(h) + backoff_weight)`` up to ``order`` tokens.

    Unigrams add ``unigram_prior`` to every count. ``block_tokens`` bounds task memory, and ``fan_out`` bounds the
    number of requests that a block or relay is split into. Neither affects the results.
    """

    order: int = 2
    backoff_weight: float = 200.0
    unigram_prior: float = 0.5
    block_tokens: int = 1_500_000
    fan_out: int = 4096

    def __post_init__(self):
        if (
            min(self.order, self.backoff_weight, self.unigram_prior, self.block_tokens)
            <= 0
        ):
            raise ValueError("all settings of the models must be positive")
        if self.fan_out < 2:
            raise ValueError("the fan-out must be at least 2")

    def route(self, tokens: float) -> list[int]:
        """Return the fan-out of each hop, using the fewest hops that split the hash range into block-sized shards."""
        num_shards, num_hops = max(math.ceil(tokens / self.block_tokens), 1), 1
        while self.fan_out**num_hops < num_shards:
            num_hops += 1
        return [
            next(
                factor
                for factor in range(1, self.fan_out + 1)
                if factor**num_hops >= num_shards
            )
        ] * num_hops


class _CorpusTotals(NamedTuple):
    """Document and token counts, each as a (target, background) pair."""

    documents: np.ndarray
    tokens: np.ndarray


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, models: NgramModels = NgramModels()
) -> DataFrame:
    """Score the full text of each ``doc_id, text`` row against the documents whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``n_tokens`` (words, punctuation marks and one end token), the mean ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``. Lower scores are closer to the target.

    A null or empty text has only the end token. Duplicate rows are each counted and scored. A null id never matches
    the target, and all scores are 0 if there are no target documents. Empty input gives an empty result.
    """
    docs = docs.select("doc_id", utf8("text").alias("text"))
    num_buckets = _estimate_bucket_count(docs, models.block_tokens)
    blocks = materialize_bucketed(
        _build_token_blocks(docs, models.block_tokens).selectExpr("*", _STACK),
        ["stack"],
        num_buckets,
    )
    block_docs = blocks.select(
        "stack",
        "block",
        F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("row", "doc"),
    )
    target_docs = block_docs.join(
        target.select(F.col("doc_id").alias("wanted")),
        F.expr("doc.doc_ids = wanted"),
        "left_semi",
    )
    targets_by_stack = materialize(
        target_docs.groupBy("stack").agg(
            F.collect_list(F.struct("block", "row")).alias("targets"),
            F.collect_list("doc.lengths").alias("lengths"),
        )
    )
    sizes = np.array(
        [_count_documents_and_tokens(df) for df in (targets_by_stack, blocks)], float
    )
    corpus = _CorpusTotals(*sizes.T)
    fan_outs = models.route(corpus.tokens[1])

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _Block(batch[row : row + 1]).requests(
                    models.order, fan_outs[0]
                )

    def score_stack(stack: pa.Table, responses: pa.Table) -> pa.Table:
        decoded_blocks = (_Block(stack[row : row + 1]) for row in range(len(stack)))
        return pa.concat_tables(
            [block.scores(responses, models, corpus) for block in decoded_blocks]
        )

    labelled_blocks = blocks.join(
        targets_by_stack.drop("lengths").repartition(num_buckets, "stack"),
        "stack",
        "left",
    )
    responses_df = _build_responses(
        labelled_blocks.mapInArrow(generate_requests, _REQUESTS),
        fan_outs[0],
        fan_outs[1:],
    )
    responses_df = responses_df.selectExpr("*", _STACK).repartition(
        num_buckets, "stack"
    )
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            *StructType.fromDDL(_SCORES),
        ]
    )
    return (
        labelled_blocks.groupBy("stack")
        .cogroup(responses_df.groupBy("stack"))
        .applyInArrow(score_stack, schema)
    )


def _estimate_bucket_count(docs: DataFrame, block_tokens: int) -> int:
    """Estimate about one bucket per block, so that a task rarely processes more than one stack."""
    text_bytes = docs.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + _BYTES_PER_TOKEN))
    ).first()[0]
    num_blocks = math.ceil(text_bytes / _BYTES_PER_TOKEN / block_tokens)
    return min(
        max(num_blocks, docs.sparkSession.sparkContext.defaultParallelism), MAX_BUCKETS
    )


def _count_documents_and_tokens(blocks: DataFrame) -> tuple[int, int]:
    lengths = blocks.select(F.explode("lengths").alias("length"))
    return tuple(lengths.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first())


def _build_token_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Pack whole documents into rows of about ``block_tokens`` tokens, dictionary-encoded by each row's ``words``."""

    def build_block(buffer: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, tokens = zip(*buffer)
        indexes, words = pd.factorize(np.concatenate(tokens).view(np.int64))
        list_columns = {
            "doc_ids": pa.concat_arrays(doc_ids),
            "lengths": np.concatenate(lengths),
            "words": words,
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        return pa.record_batch(row | {"tokens": [_pack(indexes)]})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for first_row, texts in iter_batches(batch["text"]):
                tokens, lengths = hash_tokens(texts, punctuation=True)
                tokens_with_end = np.insert(tokens, np.cumsum(lengths), _END)
                buffer.append(
                    (
                        batch["doc_id"].take(first_row + np.arange(len(texts))),
                        lengths + 1,
                        tokens_with_end,
                    )
                )
                if sum(len(part[2]) for part in buffer) >= block_tokens:
                    yield build_block(buffer)
                    buffer = []
        if buffer:
            yield build_block(buffer)

    doc_ids_field = StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
    schema = StructType(
        [
            doc_ids_field,
            *StructType.fromDDL(
                "lengths array<long>, words array<long>, tokens binary"
            ),
        ]
    )
    return docs.mapInArrow(tokenize_partition, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


class _Block:
    """A token block decoded from one stored row. Array pairs are ordered (target, background)."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.tokens = (
            row["words"][0]
            .values.to_numpy()
            .view(np.uint64)[_unpack(row["tokens"][0].as_py())]
        )
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        target_rows = [
            target["row"]
            for target in row["targets"][0].as_py() or []
            if target["block"] == self.number
        ]
        self.in_target = np.isin(np.arange(len(self.lengths)), target_rows)

    def _ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n up to ``order`` with the hash of the n-gram ending at each token."""
        context_hashes = np.zeros_like(self.tokens)
        for n in range(1, order + 1):
            keys = mix64(context_hashes + self.tokens)
            yield n, keys
            context_hashes = np.roll(keys, 1)
            context_hashes[self.firsts] = _START

    def requests(self, order: int, num_shards: int) -> Iterator[pa.RecordBatch]:
        """Yield shard requests containing this block's distinct n-grams and their local counts."""
        for n, keys in self._ngrams(order):
            distinct_keys, background_counts = np.unique(keys, return_counts=True)
            target_keys, target_counts = np.unique(
                keys[self.in_target[self.owners]], return_counts=True
            )
            counts = np.stack([np.zeros_like(background_counts), background_counts])
            counts[0, np.searchsorted(distinct_keys, target_keys)] = target_counts
            yield _build_shard_requests(
                n, self.number, distinct_keys, counts, num_shards, np.arange(num_shards)
            )

    def scores(
        self, responses: pa.Table, models: NgramModels, corpus: _CorpusTotals
    ) -> pa.Table:
        masks_and_scales = [
            (self.in_target, 1.0),
            (np.ones_like(self.in_target), corpus.tokens[0] / corpus.tokens[1]),
        ]
        probs, context_counts = [None, None], [None, None]
        responses = responses.filter(responses["block"].to_numpy() == self.number)
        vocab_size = responses["owned"].to_numpy()[responses["n"].to_numpy() == 1].sum()
        for n, keys in self._ngrams(models.order):
            totals = _unpack_count_pairs(
                responses.filter(responses["n"].to_numpy() == n).sort_by("shard")[
                    "totals"
                ]
            )
            key_ranks, in_doc_counts = self._rank_and_own_count(keys)
            for model_idx, (in_model, scale) in enumerate(masks_and_scales):
                count = scale * (
                    totals[model_idx][key_ranks] - in_doc_counts * in_model[self.owners]
                )
                if n == 1:
                    num_other_tokens = (
                        scale
                        * (corpus.tokens[model_idx] - self.lengths * in_model)[
                            self.owners
                        ]
                    )
                    probs[model_idx] = (count + models.unigram_prior) / (
                        num_other_tokens + models.unigram_prior * vocab_size
                    )
                else:
                    smoothed = count + models.backoff_weight * probs[model_idx]
                    probs[model_idx] = smoothed / (
                        context_counts[model_idx] + models.backoff_weight
                    )
                context_counts[model_idx] = np.roll(count, 1)
                context_counts[model_idx][self.firsts] = scale * (
                    corpus.documents[model_idx] - in_model
                )
        target_loss, background_loss = (
            np.add.reduceat(-np.log2(prob), self.firsts) / self.lengths
            for prob in probs
        )
        losses = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        return pa.table({"doc_id": self.doc_ids, "n_tokens": self.lengths, **losses})

    def _rank_and_own_count(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based dense rank and the within-document count of each token's n-gram."""
        order = np.argsort(keys, kind="stable")
        is_new_key = np.append(True, np.diff(keys[order]) != 0)
        run_lengths = np.diff(
            np.flatnonzero(
                is_new_key | np.append(True, np.diff(self.owners[order]) != 0)
            ),
            append=len(keys),
        )
        key_ranks, in_doc_counts = np.empty((2, len(keys)), np.int32)
        key_ranks[order], in_doc_counts[order] = np.cumsum(is_new_key) - 1, np.repeat(
            run_lengths, run_lengths
        )
        return key_ranks, in_doc_counts


def _build_shard_requests(
    n: int,
    sender_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
    asked: np.ndarray,
) -> pa.RecordBatch:
    """Range-partition and delta-encode the sorted keys into one request, possibly empty, per shard in ``asked``."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )
    split_points = np.searchsorted(shard_ids, asked[1:])
    return pa.record_batch(
        {
            "n": np.full(len(asked), n, np.int32),
            "shard": asked,
            "block": np.full(len(asked), sender_id),
            "keys": [
                _pack(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(keys, split_points)
            ],
            "counts": [_pack(part) for part in np.split(counts, split_points, axis=1)],
        }
    )


class _MergedRequests:
    """The requests received by one shard or relay, merged into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table, sort: bool):
        keys = [np.cumsum(_unpack(packed)) for packed in requests["keys"].to_pylist()]
        self._senders = requests.select(["n", "shard", "block"])
        self._cuts = np.cumsum([len(part) for part in keys])[:-1]
        self._index, self.keys = pd.factorize(
            np.concatenate(keys).view(np.uint64), sort=sort
        )
        self.counts = np.stack(
            [
                np.bincount(self._index, model_counts).astype(np.int64)
                for model_counts in _unpack_count_pairs(requests["counts"])
            ]
        )

    def answer(self, totals: np.ndarray, num_shard_keys: int) -> pa.Table:
        """Build one response per sender with its ``totals`` in request order and the shard's distinct key count."""
        parts = np.split(totals[:, self._index], self._cuts, axis=1)
        responses = self._senders.append_column("totals", pa.array(map(_pack, parts)))
        return responses.append_column("owned", pa.repeat(num_shard_keys, len(parts)))


def _build_responses(
    requests: DataFrame, num_shards: int, fan_outs: Sequence[int]
) -> DataFrame:
    """Return global counts for requests to ``num_shards`` shards, with one relay stage per entry in ``fan_outs``.

    A relay merges one shard's requests from a subset of senders and forwards them to the sub-shards as a block would.
    """

    def aggregate_counts(shard_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(shard_requests, sort=False)
        return merged.answer(merged.counts, len(merged.keys))

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        n, shard, relay = (
            relay_requests[name][0].as_py() for name in ("n", "shard", "relay")
        )
        merged = _MergedRequests(relay_requests, sort=True)
        sub_shards = shard * fan_outs[0] + np.arange(fan_outs[0])
        return pa.table(
            _build_shard_requests(
                n,
                relay,
                merged.keys,
                merged.counts,
                num_shards * fan_outs[0],
                sub_shards,
            )
        )

    def forward_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = _unpack_count_pairs(responses.sort_by("finer")["totals"])
        return _MergedRequests(relay_requests, sort=True).answer(
            totals, sum(responses["owned"].to_pylist())
        )

    def repartition_and_group(messages: DataFrame, *key_columns: str) -> GroupedData:
        min_partitions = min(
            num_shards * math.prod(fan_outs) // _INBOXES_PER_TASK, MAX_TASKS
        )
        num_partitions = max(
            min_partitions, messages.sparkSession.sparkContext.defaultParallelism
        )
        return messages.repartition(num_partitions, "n", *key_columns).groupBy(
            "n", *key_columns
        )

    if not fan_outs:
        return repartition_and_group(requests, "shard").applyInArrow(
            aggregate_counts, _REPLIES
        )
    relays = repartition_and_group(
        requests.withColumn("relay", F.pmod(F.xxhash64("block"), math.prod(fan_outs))),
        "shard",
        "relay",
    )
    sub_shard_responses = _build_responses(
        relays.applyInArrow(forward_requests, _REQUESTS),
        num_shards * fan_outs[0],
        fan_outs[1:],
    )
    relay_responses = sub_shard_responses.selectExpr(
        "n",
        f"shard DIV {fan_outs[0]} AS shard",
        "block AS relay",
        "shard AS finer",
        "totals",
        "owned",
    )
    return relays.cogroup(
        repartition_and_group(relay_responses, "shard", "relay")
    ).applyInArrow(forward_responses, _REPLIES)


def _unpack_count_pairs(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decompress and concatenate payloads into a two-row array of target and background counts."""
    return np.hstack(
        [_unpack(packed).reshape(2, -1) for packed in payloads.to_pylist()]
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
