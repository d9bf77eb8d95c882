"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count, permutations
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastebridge.sources.dataset import SCHEMAS

RATINGS = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
PRODUCT_RATINGS = SCHEMAS["source_ratings"]
EDGES = SCHEMAS["neighbor_edges"]
EVENTS = SCHEMAS["rating_events"]


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(rows: Iterable[tuple], schema: str = RATINGS) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(rows, schema))


def flatten(matrix: Mapping) -> list[tuple]:
    """Flatten ``{a: {b: value}}`` into ``(a, b, value)`` rows."""
    return [
        (a, b, value) for a, values in matrix.items() for b, value in values.items()
    ]


def symmetric_edges(pairs: Mapping[tuple, float]) -> list[tuple]:
    """Expand ``{(a, b): value}`` into edges in both directions."""
    return [
        edge
        for (a, b), value in pairs.items()
        for edge in ((a, b, value), (b, a, value))
    ]


def pearson_edges(ratings: Iterable[tuple]) -> Iterator[tuple]:
    """Yield Pearson similarity edges as ``(src, dst, overlap, cosine)``, computed in plain Python."""
    ratings_by_user = defaultdict(list)
    for user, item, rating in ratings:
        ratings_by_user[user].append((item, rating))
    means = {
        user: sum(rating for _, rating in user_ratings) / len(user_ratings)
        for user, user_ratings in ratings_by_user.items()
    }
    for a, b in permutations(ratings_by_user, 2):
        co_rated = [
            (item, x - means[a], y - means[b])
            for item, x in ratings_by_user[a]
            for other_item, y in ratings_by_user[b]
            if item == other_item
        ]
        if squared_norm_product := sum(x * x for _, x, _ in co_rated) * sum(
            y * y for _, _, y in co_rated
        ):
            yield a, b, len({item for item, _, _ in co_rated}), sum(
                x * y for _, x, y in co_rated
            ) / math.sqrt(squared_norm_product)


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_event(
    event_id: int, user: int | None, item: int | None, rating: float | None, at: float
) -> tuple:
    """Build an event log row whose event time is hour ``at`` and whose arrival time increases with its ID."""
    return (
        event_id,
        user,
        item,
        rating,
        timestamp_at_hour(at),
        timestamp_at_hour(2000 + event_id),
    )


def write_lines(path: Path, lines: Iterable[str | tuple]) -> str:
    """Write lines to a text file, joining tuples with tabs, and return its path."""
    path.write_text(
        "".join(
            (line if isinstance(line, str) else "\t".join(map(str, line))) + "\n"
            for line in lines
        )
    )
    return str(path)


def write_parquet(path: Path, rows: Iterable[tuple], schema: str = RATINGS) -> str:
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a Parquet dataset and return its directory. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, in a sort order that is robust to floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_rows(actual, expected, tolerance: float = 1e-6) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _rows_match(a, b, tolerance)
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _sort_key(value) -> tuple:
    if isinstance(value, int | float):
        return 0, value if isinstance(value, int) else round(value + math.pi * 1e-7, 5)
    return 1, str(value)


def _rows_match(left: tuple, right: tuple, tolerance: float) -> bool:
    def values_match(a, b) -> bool:
        return (
            abs(a - b) <= tolerance
            if isinstance(a, float) and isinstance(b, int | float)
            else a == b
        )

    return len(left) == len(right) and all(map(values_match, left, right))


@contextmanager
def counting_rows(spark: SparkSession, with_bytes: bool = False) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` by this thread's Spark jobs within the block.

    The yielded counter is populated when the block exits. Set ``with_bytes`` to also record ``shuffled_bytes``.
    """
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    scala_context = context._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        scala_context.statusTracker().getJobIdsForTag(tag),
    )
    # Ignore evicted stages: Spark evicts skipped stages first, and those processed no rows.
    stage_ids = filter(
        context.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(scala_context.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        if with_bytes:
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to run normally for the first ``after`` calls and raise :class:`Stopped` on all later ones."""
    original = getattr(owner, method)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= after:
            raise Stopped
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield
