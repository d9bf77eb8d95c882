"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastebridge.plans import (
    cross_domain,
    evaluation,
    events,
    files,
    graph,
    learned,
    predictions,
    ratings,
    recommendations,
    similarity,
    streams,
)

_MODULES = (
    files,
    ratings,
    similarity,
    graph,
    predictions,
    evaluation,
    recommendations,
    cross_domain,
    learned,
    events,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function taking ``(spark, data_dir)`` and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
