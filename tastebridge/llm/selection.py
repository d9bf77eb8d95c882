"""Row selection: sample training data and apply filter results from a narrow table to the full documents.

The join key combines the document id with a content hash, so different documents are not confused when their ids are
null or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.llm.bloom import BloomFilter
from tastebridge.operators.ranking import first_per_key
from tastebridge.sources.scratch import materialize


@dataclass(frozen=True)
class DocumentKey:
    """Composite key of ``doc_id`` and a hash of the ``content`` columns. Keys sort by id, nulls last."""

    content: tuple[str, ...] = ("text",)

    def of(self, docs: DataFrame) -> Column:
        content_hash = F.xxhash64(*(docs[name] for name in self.content))
        return F.struct(
            docs["doc_id"].isNull().alias("unnamed"),
            docs["doc_id"],
            content_hash.alias("content"),
        )

    def as_id(self, docs: DataFrame) -> DataFrame:
        """Select the composite key as ``doc_id`` along with the content columns, for use as operator input."""
        return docs.select(self.of(docs).alias("doc_id"), *self.content)

    def drop(self, docs: DataFrame, rejected: DataFrame) -> DataFrame:
        """Drop the documents whose key appears in the ``doc_id`` column of ``rejected``.

        The documents are scanned twice so that only rows matching a Bloom filter go through the anti join.
        """
        keys = materialize(rejected.select("doc_id").distinct())
        maybe_rejected = BloomFilter(keys.select(F.xxhash64("doc_id"))).may_contain(
            F.xxhash64(self.of(docs))
        )
        false_positives = docs.filter(maybe_rejected).join(
            keys, self.of(docs) == keys["doc_id"], "left_anti"
        )
        return docs.filter(~maybe_rejected).union(false_positives)

    def collapse_repeats(self, docs: DataFrame, report: DataFrame) -> DataFrame:
        """Deduplicate the rows whose key appears more than once in ``report``, shuffling only those rows.

        If duplicates differ in other columns, keep the row that sorts first as JSON.
        """
        dup_keys = materialize(
            report.groupBy("doc_id").count().filter(F.col("count") > 1)
        )
        if dup_keys.isEmpty():
            return docs
        dup_rows = docs.join(dup_keys, self.of(docs) == dup_keys["doc_id"], "left_semi")
        keyed = dup_rows.select(
            self.of(dup_rows).alias("key"), F.struct("*").alias("row")
        )
        return self.drop(docs, dup_keys).union(
            first_per_key(keyed, ["key"], [F.to_json("row")]).select("row.*")
        )


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` training rows by taking those with the smallest hashes.

    Prefiltering on the hash keeps the number of rows to sort from growing with the number of partitions.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(row_hash < fraction * 2.0**63).orderBy(row_hash).limit(max_rows)
