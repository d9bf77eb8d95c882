"""Ranking and ordering within groups, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastebridge.operators.joins import split_join
from tastebridge.session import get_shuffle_partitions, tile_rows
from tastebridge.sources.scratch import materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(df: DataFrame, keys: Sequence[str], order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows per key with a 1-based ``rank``. ``order`` should break all ties.

    Each input partition is limited to ``n`` rows per key before the shuffle. Spark does this automatically up to
    a threshold on ``n``; above it, the partitions are ranked in a separate step.
    """
    if n < 1:
        raise ValueError(f"the number of rows to keep must be positive, not {n}")

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn("_salt", F.spark_partition_id()), *keys, "_salt"
        ).drop("_salt", "rank")
    return rank_and_limit(df, *keys)


def ranking_key(score: Column | str, tie_break: Column | str) -> Column:
    """Build a sort key that orders by ``score`` descending, then ``tie_break`` ascending."""
    return F.named_struct(
        F.lit("shortfall"), F.negative(score), F.lit("tie_break"), tie_break
    )


def outranks(candidate: Column, cutoff: Column) -> Column:
    """Check whether a :func:`ranking_key` sorts before ``cutoff``. Always true for a null cutoff (list not yet full)."""
    return cutoff.isNull() | (candidate < cutoff)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key according to ``order``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_first", row_number).filter(F.col("_first") == 1).drop("_first")
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum per key for each expression in ``totals``. ``order`` must break all ties.

    A window over the key would sort a hot key in one task. Instead, the rows are range-partitioned evenly, each
    partition is summed independently, and keys that span partitions are offset by their earlier totals. The
    partitions are materialized because their bounds come from sampling and must not be recomputed.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    if not keys:
        keys, partitioned = ["_all"], partitioned.withColumn("_all", F.lit(True))
    partitioned = materialize(partitioned)

    def preceding_window(partition_cols: Sequence[str], order_by: Order):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    subtotals = partitioned.groupBy("_slice", *keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = subtotals.select(
        "_slice",
        *keys,
        *(
            F.sum(name)
            .over(preceding_window(keys, ["_slice"]))
            .alias(f"_carried_{name}")
            for name in totals
        ),
    ).dropna(how="all", subset=[f"_carried_{name}" for name in totals])
    prefix_sums = {
        name: F.zeroifnull(F.col(f"_carried_{name}"))
        + F.coalesce(
            F.sum(value).over(preceding_window(["_slice", *keys], order)), F.lit(0)
        )
        for name, value in totals.items()
    }
    # Only a partition's first key can continue from an earlier one, so this broadcasts at most one row per partition.
    joined = partitioned.join(F.broadcast(offsets), ["_slice", *keys], "left")
    return joined.withColumns(prefix_sums).select(*df.columns, *totals)


def with_position(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add each row's 0-based ``position`` within its key. Safe for hot keys."""
    return running_totals(df, keys, order, {"position": F.lit(1)})


def assign_first_available(
    recipients: DataFrame,
    candidates: DataFrame,
    taken: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
) -> DataFrame:
    """Assign each recipient the first ``n`` ``candidates`` that match on ``keys``, excluding the pairs in ``taken``.

    ``taken`` consists of the id columns of a recipient and of a candidate. For a recipient with ``t`` exclusions,
    only the first ``n + t`` candidates need to be looked up. The cost therefore scales with the three inputs rather
    than the cross product of recipients and candidates. The result has the columns of both and a 1-based ``rank``.
    """
    recipient_keys = [name for name in taken.columns if name in recipients.columns]
    skip_counts = taken.groupBy(*recipient_keys).agg(F.count("*").alias("_skips"))
    depths = split_join(recipients, skip_counts, recipient_keys, "left").withColumn(
        "_depth", n + F.zeroifnull("_skips")
    )
    probes = _repeat_rows(depths, "_depth", recipient_keys).select(
        *recipients.columns, "position"
    )
    joined = split_join(
        probes, with_position(candidates, keys, order), ["position", *keys]
    )
    return top_n(
        joined.join(taken, taken.columns, "left_anti"), recipient_keys, ["position"], n
    ).drop("position")


def _repeat_rows(df: DataFrame, count: str, id_cols: Sequence[str]) -> DataFrame:
    """Repeat each row for every ``position`` below its ``count``, spreading large counts across partitions in pages."""
    page_size = tile_rows(df.sparkSession)
    last_position = F.col(count) - 1
    pages = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), last_position, F.lit(page_size)))
    )
    positions = F.sequence(
        "_start", F.least(F.col("_start") + (page_size - 1), last_position)
    )
    repartitioned = pages.repartition(
        get_shuffle_partitions(df.sparkSession), *id_cols, "_start"
    )
    return repartitioned.withColumn("position", F.explode(positions))
