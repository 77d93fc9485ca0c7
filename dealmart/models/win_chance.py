"""Win probability per deal stage, modelled as an absorbing Markov chain.

Stage history is aggregated into transition probabilities. Each iteration then eliminates an
independent set of stages, replacing transitions into them with their outgoing transitions. This is
subtraction-free Gaussian elimination (Grassmann, Taksar and Heyman, 1985), so it is exact even for
cycles with a low exit probability, and a chain of any length shrinks by a third per iteration. On
convergence, every stage transitions directly to won or lost.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from dealmart.common import frames
from dealmart.common.scratch import iterate_until_converged, materialize
from dealmart.config import LOST_STAGE, WON_STAGE


def _is_terminal_stage(column: str) -> Column:
    return col(column).isin(WON_STAGE, LOST_STAGE)


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalize weights per stage, ignoring self-loops as they only delay the outcome.

    A stage with only self-loops is treated as lost.
    """
    is_self_loop = col("stage") == col("target")
    outgoing = transitions.groupBy(
        "stage",
        "bypassed",
        when(is_self_loop, LOST_STAGE).otherwise(col("target")).alias("target"),
    ).agg(F.sum(when(is_self_loop, 0.0).otherwise(col("share"))).alias("share"))
    total = F.sum("share").over(Window.partitionBy("stage"))
    return outgoing.withColumn("share", coalesce(try_divide("share", total), lit(1.0)))


def _initial_transition_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Convert transition counts to probabilities.

    Non-terminal stages with no outgoing transitions are treated as lost. Stages with no incoming
    transitions are marked as already eliminated.
    """
    sources = transition_counts.selectExpr(
        "stage_raw AS moved_to", "true AS goes_on"
    ).distinct()
    targets = transition_counts.selectExpr(
        "moved_to AS stage_raw", "true AS is_reached"
    ).distinct()
    target = when(col("goes_on") | _is_terminal_stage("moved_to"), col("moved_to"))
    transitions = (
        transition_counts.join(sources, "moved_to", "left")
        .join(targets, "stage_raw", "left")
        .select(
            "stage_raw", isnull("is_reached"), target.otherwise(LOST_STAGE), "moves"
        )
    )
    return _normalize_transitions(
        transitions.toDF("stage", "bypassed", "target", "share")
    )


def _eliminate_independent_stages(transitions: DataFrame, iteration: int) -> DataFrame:
    """Eliminate every stage whose hash priority is lower than that of all its neighbours."""
    priorities = (
        expr(f"(xxhash64({iteration}, {column}), {column} AS stage)")
        for column in ("stage", "target")
    )
    active_edges = transitions.filter(~col("bypassed") & ~_is_terminal_stage("target"))
    deferred_stages = active_edges.select(
        greatest(*priorities)["stage"], lit(True)
    ).toDF("stage", "waits")
    flagged = transitions.join(deferred_stages.distinct(), "stage", "left")
    outgoing_edges = flagged.filter("NOT bypassed AND waits IS NULL").selectExpr(
        "stage AS target", "target AS beyond", "share AS share_beyond"
    )
    rerouted = flagged.join(outgoing_edges, "target", "left").selectExpr(
        "stage",
        "waits IS NULL AS bypassed",
        "coalesce(beyond, target) AS target",
        "share * coalesce(share_beyond, 1) AS share",
    )
    return _normalize_transitions(rerouted)


def win_probability_by_stage(history: DataFrame) -> DataFrame:
    """Return the outgoing transition count and win probability for each raw source stage."""
    transitions = history.filter(
        isnotnull("moved_to") & ~_is_terminal_stage("stage_raw")
    )
    transition_counts = materialize(
        frames.count_by(transitions, "stage_raw", "moved_to", name="moves")
    )
    iterations = count()
    outcomes = iterate_until_converged(
        _initial_transition_probabilities(transition_counts),
        lambda df, _: _eliminate_independent_stages(df, next(iterations)),
        lambda df: df.filter(~_is_terminal_stage("target")).isEmpty(),
    )
    win_probabilities = outcomes.filter(col("target") == WON_STAGE).selectExpr(
        "stage AS stage_raw", "share"
    )
    return (
        frames.stack(transition_counts, win_probabilities)
        .groupBy("stage_raw")
        .agg(
            F.sum("moves").alias("moves"), expr("coalesce(sum(share), 0) AS win_chance")
        )
    )
