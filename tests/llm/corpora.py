"""Helpers for building small test corpora. All texts, names, numbers and keys in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df, write_parquet

DOCUMENTS = "doc_id BIGINT, text STRING, source STRING"
PAGES = "page_id BIGINT, url STRING, html STRING"
BENCHMARK = "item_id BIGINT, text STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"

_SCHEMAS = {
    "documents": DOCUMENTS,
    "pages": PAGES,
    "benchmark": BENCHMARK,
    "labels": LABELS,
}
_SYLLABLES = "ka lo mi ne ru sa té vo wi zu bra gen".split()


def prose(seed: int, words: int = 80, syllables: Iterable[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words. Different seeds produce almost no phrase overlap."""
    rng, syllables = random.Random(seed), list(syllables)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(words)
    )
    return " ".join(
        word + ("." if i % 9 == 8 else "") for i, word in enumerate(random_words)
    )


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return make_df(rows, DOCUMENTS)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("mine") for name in ("_route", "count", *names)})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
