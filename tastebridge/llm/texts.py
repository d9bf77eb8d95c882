"""Column expressions for text, and helpers for processing it in size-bounded batches in Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = 1 << 20


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def decode_utf8(raw: bytes) -> str:
    """Decode UTF-8. Spark does not validate strings, so invalid bytes become U+FFFD instead of failing the task."""
    return raw.decode("utf-8", "replace")


def iter_batches(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(first row index, texts)`` batches of about 1 MiB, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _BATCH_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:end].to_pylist()


def map_text_batches(
    func: Callable[[list[bytes]], Iterable], column: str, result_type: str
) -> Column:
    """Apply ``func``, which returns one result per text, to bounded batches of UTF-8 texts. Null counts as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def analyse_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(batch)), arrow_type) for _, batch in iter_batches(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return analyse_texts(utf8(column))


def map_texts(func: Callable[[bytes], object], column: str, result_type: str) -> Column:
    """Apply ``func`` to each text individually, using :func:`map_text_batches`."""
    return map_text_batches(lambda batch: map(func, batch), column, result_type)
