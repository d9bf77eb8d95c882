"""Ranked lexical search: BM25 in integer arithmetic over an inverted index that is sharded by document.

Each shard indexes a bounded amount of text, so even the most common term's posting list fits in a task. Term weights
and length statistics are computed over the whole corpus. Each query block is joined to its terms' posting lists in each
shard, where :mod:`best_position` finds the shard's top-k documents; only those candidates are ranked across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tastebridge.llm.best_position import ImpactLists
from tastebridge.llm.texts import utf8
from tastebridge.operators.joins import split_join, tiled_join
from tastebridge.operators.ranking import top_n
from tastebridge.session import get_shuffle_partitions
from tastebridge.sources.scratch import materialize

# Maps each byte to its lowercase form, or to 0 for delimiters (all non-alphanumeric ASCII).
_TERM_BYTES = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)
# Per-row overhead counted towards the shard size, in addition to the text.
_ROW_BYTES = 32


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Integer scores are exact, so ties are order-independent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def relative_lengths(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return lengths as a percentage of the mean, damped by ``b``. Uses Python integers to avoid overflow."""
        return (
            100
            - self.b_percent
            + lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * relative_lengths)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index stored as ``rows`` of ``shard, term, members, counts, doc_ids``; write them out to persist it.

    Each term row is a posting list of shard-local document indices (``members``) and term frequencies (``counts``).
    Each shard also has one header row with a null term, holding its ``doc_ids`` in ascending order and the document
    lengths as ``counts``.
    """

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = 16 << 20) -> LexicalIndex:
        """Index the full text of ``doc_id, text`` rows without a shuffle.

        A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased. Every row with a
        term counts as a document, including duplicates and rows with null ids. Null and empty texts have no terms.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard in enumerate(
                _split_into_shards(batches, shard_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield from _build_inverted_index(shard, shard_id).to_batches()

        schema = StructType.fromDDL(
            "shard long, term binary, members array<int>, counts array<int>"
        )
        schema.add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
        return cls(
            materialize(
                docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
                    index_partition, schema
                )
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        bm25: Bm25 = Bm25(),
        block_terms: int = 200_000,
    ) -> DataFrame:
        """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents of each ``item_id, text`` query.

        Only positive scores are returned, so a query with no matches produces no rows. Query terms count once per
        occurrence. Ties are broken by ascending ``doc_id``, nulls last. Rows with the same ``item_id``, including null,
        form one query from their distinct texts. Queries are processed in blocks of about ``block_terms`` terms.
        """
        headers = self.rows.filter(F.col("term").isNull())
        postings = self.rows.filter(F.col("term").isNotNull())
        lengths = headers.select(F.explode("counts").alias("length"))
        n_docs, n_terms = lengths.agg(
            F.count_if(F.col("length") > 0), F.sum("length")
        ).first()

        terms = materialize(_extract_query_terms(queries))
        n_blocks = max(math.ceil(terms.count() / block_terms), 1)
        terms = terms.withColumn(
            "block", F.pmod(F.xxhash64("item_id"), n_blocks).cast("int")
        )
        blocks_by_term = materialize(
            terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
        )
        postings = materialize(split_join(postings, blocks_by_term, ["term"]))

        headers = headers.withColumn(
            "blocks", F.sequence(F.lit(0), F.lit(n_blocks - 1))
        )
        tiles = headers.select("shard", F.explode("blocks").alias("block"))
        tasks = tiled_join(
            tiles,
            materialize(_weight_query_terms(terms, postings, n_docs)),
            ["block"],
            ("shard", "item_id"),
        )
        index_rows = (
            postings.unionByName(headers)
            .withColumn("block", F.explode("blocks"))
            .drop("blocks")
        )

        def rank_tile(tile_index: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return _rank_tile(tile_index, tile_queries, k, bm25, n_docs, n_terms)

        schema = StructType().add("item_id", queries.schema["item_id"].dataType)
        schema.add("doc_id", self.rows.schema["doc_ids"].dataType.elementType).add(
            "score", "long"
        )
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        keys = ["shard", "block"]
        left, right = (
            df.repartition(n_partitions, *keys).groupBy(*keys)
            for df in (index_rows, materialize(tasks))
        )
        candidates = left.cogroup(right).applyInArrow(rank_tile, schema)
        top_docs = top_n(
            candidates, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
        )
        return top_docs.select("item_id", "rank", "doc_id", "score")


def split_terms(texts: pa.Array) -> pa.Array:
    """Tokenize each UTF-8 text into a list of terms."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chars = _TERM_BYTES[
        np.frombuffer(b" ".join([b"", *texts.to_pylist(), b""]), np.uint8)
    ]
    in_term = chars != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    terms = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(chars[in_term])],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)])), terms
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group whole documents into shards, closing each shard once it reaches or exceeds ``shard_bytes``."""
    chunks, remaining_bytes = [], shard_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            chunks.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(chunks)
                chunks, remaining_bytes = [], shard_bytes
    if chunks:
        yield pa.Table.from_batches(chunks)


def _build_inverted_index(docs: pa.Table, shard_id: int) -> pa.Table:
    docs = docs.sort_by("doc_id").combine_chunks()
    doc_terms = split_terms(docs["text"].chunk(0))
    lengths = doc_terms.value_lengths()
    terms = doc_terms.flatten().dictionary_encode()
    doc_indices = np.repeat(np.arange(len(docs)), lengths)
    postings, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) << 32 | doc_indices,
        return_counts=True,
    )
    offsets = np.searchsorted(postings, np.arange(len(terms.dictionary) + 1) << 32)
    posting_lists = {
        "term": terms.dictionary,
        "members": pa.ListArray.from_arrays(offsets, postings.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }
    header = {
        "counts": pa.ListArray.from_arrays([0, len(docs)], lengths),
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"].chunk(0)),
    }
    rows = pa.concat_tables(
        [pa.table(posting_lists), pa.table(header)], promote_options="default"
    )
    return rows.add_column(0, "shard", pa.repeat(shard_id, len(rows)))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return each query's term frequencies as ``item_id, term, repeats``."""
    texts = queries.select("item_id", utf8("text").alias("text")).distinct()
    terms = texts.select(
        "item_id",
        F.explode(F.arrow_udf(split_terms, "array<binary>")("text")).alias("term"),
    )
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _weight_query_terms(
    terms: DataFrame, postings: DataFrame, n_docs: int
) -> DataFrame:
    """Return ``block, item_id, terms``, weighting terms by IDF times query term frequency and dropping zero weights."""
    idf_ratio = F.lit(2.0 * n_docs + 2) / (2 * F.sum(F.size("members")) + 1)
    weights = (
        postings.groupBy("term")
        .agg(F.floor(1000 * F.ln(idf_ratio)).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    term = F.struct("term", (F.col("weight") * F.col("repeats")).alias("weight"))
    return (
        split_join(terms, weights, ["term"])
        .groupBy("block", "item_id")
        .agg(F.collect_list(term).alias("terms"))
    )


def _rank_tile(
    index_rows: pa.Table,
    queries: pa.Table,
    k: int,
    bm25: Bm25,
    n_docs: int,
    n_terms: int,
) -> pa.Table:
    """Return ``item_id, doc_id, score`` for the top ``k`` documents in one shard, for each query in one block."""
    header = index_rows.filter(index_rows["term"].is_null())
    postings = index_rows.filter(index_rows["term"].is_valid())
    relative_lengths = bm25.relative_lengths(
        pc.list_flatten(header["counts"]).to_numpy(), n_docs, max(n_terms, 1)
    )
    doc_indices, term_freqs = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("members", "counts")
    )
    sizes = pc.list_value_length(postings["members"]).to_numpy()
    impact_lists = ImpactLists(
        sizes, doc_indices, bm25.impacts(term_freqs, relative_lengths[doc_indices])
    )

    query_terms, weights = pc.list_flatten(queries["terms"]).flatten()
    term_ids, weights = (
        pc.index_in(query_terms, postings["term"]).fill_null(-1).to_numpy(),
        weights.to_numpy(),
    )
    ends = np.cumsum(pc.list_value_length(queries["terms"]).to_numpy())
    rankings = [
        impact_lists.top(
            query_term_ids[query_term_ids >= 0], query_weights[query_term_ids >= 0], k
        )
        for query_term_ids, query_weights in zip(
            np.split(term_ids, ends[:-1]), np.split(weights, ends[:-1])
        )
    ]
    query_indices = np.repeat(
        np.arange(len(rankings)), [len(ranking.scores) for ranking in rankings]
    )
    top_doc_indices = np.concatenate([ranking.documents for ranking in rankings])
    return pa.table(
        {
            "item_id": queries["item_id"].take(query_indices),
            "doc_id": pc.list_flatten(header["doc_ids"]).take(top_doc_indices),
            "score": np.concatenate([ranking.scores for ranking in rankings]),
        }
    )
