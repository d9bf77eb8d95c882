"""Leave-one-out influence of each rater on other users' predictions and their accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebridge.models.neighborhood import Neighborhood
from tastebridge.operators.blocs import compute_cohort_effects
from tastebridge.operators.evaluation import absolute_error
from tastebridge.operators.joins import split_join
from tastebridge.operators.ratings import CELL_KEYS
from tastebridge.operators.scoring import (
    as_cases,
    vote_columns,
    score_from_votes,
    sum_aggregates,
    vote_terms,
)
from tastebridge.sources.scratch import materialize

_PEARSON = Neighborhood()


def rater_influence(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return ``user_id, cases, changed, mae_with, mae_without`` for each rater contributing to a Pearson prediction.

    ``changed`` counts the rater's ``cases`` whose prediction would differ without them. Other users' means and
    similarities do not depend on the rater, so leaving them out only requires subtracting their vote, not refitting.
    """
    model = _PEARSON.fit(training)
    graph = model.graph
    cases = model.with_baseline(
        as_cases(held_out)
        .groupBy(*CELL_KEYS, "actual")
        .agg(F.count("*").alias("repeats"))
    )
    cases = materialize(cases)
    if graph.anchors is None:
        contributors = materialize(
            graph.contributors(cases, model.matrix).select(
                *CELL_KEYS, "rater", "n", "total", "sim"
            )
        )
        votes = contributors.withColumns(vote_terms(F.col("sim")))
    else:
        graph = graph.stored()
        contributors = graph.contributors(cases, model.matrix)
        votes = graph.votes(cases, model.matrix)
    case_votes = materialize(
        split_join(
            cases,
            votes.groupBy(*CELL_KEYS).agg(*sum_aggregates(vote_columns())),
            CELL_KEYS,
        )
    )

    effects = _leave_one_out_effects(F.col("sim"))
    joined = split_join(contributors, case_votes, CELL_KEYS)
    if graph.anchors is None:
        effects_df = joined.select(
            "rater", *(effect.alias(name) for name, effect in effects.items())
        )
    else:
        implied_effects = _leave_one_out_effects(F.zeroifnull("implied"))
        corrections = joined.select(
            "rater",
            *((effects[name] - implied_effects[name]).alias(name) for name in effects),
        )
        effects_df = corrections.union(
            compute_cohort_effects(case_votes, model.matrix, graph.anchors, effects)
        )

    totals = effects_df.groupBy(F.col("rater").alias("user_id")).agg(
        *sum_aggregates({name: F.col(name) for name in effects})
    )
    error_without = F.when(F.col("changed") > 0, F.col("error_without")).otherwise(
        F.col("error_with")
    )
    mae_cols = {
        "mae_with": F.col("error_with") / F.col("cases"),
        "mae_without": error_without / F.col("cases"),
    }
    return (
        totals.filter(F.col("cases") > 0)
        .withColumns(mae_cols)
        .select("user_id", "cases", "changed", *mae_cols)
    )


def _leave_one_out_effects(similarity: Column) -> dict[str, Column]:
    """Build expressions for one rater's leave-one-out effect on a case. Rows must include the case's vote totals."""
    rater_terms = vote_terms(similarity)
    with_rater = _PEARSON.prediction(
        score_from_votes({name: F.col(name) for name in rater_terms})
    )
    without_rater = _PEARSON.prediction(
        score_from_votes(
            {name: F.col(name) - term for name, term in rater_terms.items()}
        )
    )
    case_count = F.when(similarity != 0, F.col("repeats")).otherwise(0)
    return {
        "cases": case_count,
        "changed": case_count * (with_rater != without_rater).cast("int"),
        "error_with": case_count * absolute_error(with_rater),
        "error_without": case_count * absolute_error(without_rater),
    }
