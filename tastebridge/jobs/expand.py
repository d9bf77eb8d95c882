"""Resumable graph expansion job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebridge.operators.edges import clean_edges
from tastebridge.operators.expansion import expansion_round, has_converged
from tastebridge.sources.tables import StoredTable


def expand_to_table(edges: DataFrame, iterations: int, output_path: str) -> DataFrame:
    """Overwrite a table with the graph after ``iterations`` expansions, or the cleaned graph if ``iterations <= 0``.

    Intermediate graphs are checkpointed under ``progress``, with a flag on the edges changed in each round. A rerun
    on the same edges resumes from the latest usable iteration; checkpoints from other inputs are ignored.
    """
    spark = edges.sparkSession
    iterations = max(iterations, 0)
    output_table = StoredTable(spark, output_path)
    checkpoint_table = StoredTable(spark, f"{output_path}/progress")
    input_fingerprint = _fingerprint(edges)

    graph = clean_edges(edges)
    completed_iterations = 0
    for table in (checkpoint_table, output_table):
        metadata = table.current().notes
        if (
            metadata.get("origin") == input_fingerprint
            and completed_iterations <= metadata["iteration"] <= iterations
        ):
            graph = table.read()
            completed_iterations = metadata["iteration"]
            if table is output_table and completed_iterations == iterations:
                return graph

    while completed_iterations < iterations and not has_converged(graph):
        graph = expansion_round(graph)
        completed_iterations = completed_iterations + 1
        if completed_iterations < iterations:
            graph = checkpoint_table.replace(
                graph, origin=input_fingerprint, iteration=completed_iterations
            )
    return output_table.replace(
        graph.drop("fresh"), origin=input_fingerprint, iteration=iterations
    )


def _fingerprint(edges: DataFrame) -> str:
    """Return an order-independent fingerprint of the edges."""
    row_count, checksum = edges.agg(
        F.count("*"), F.sum(F.xxhash64("src", "dst", "sim").cast("decimal(20, 0)"))
    ).first()
    return f"{row_count}:{checksum}"
