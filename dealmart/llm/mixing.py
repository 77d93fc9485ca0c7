"""Mix sources to target weights using weighted fair queueing.

See Demers, Keshav and Shenker, "Analysis and Simulation of a Fair Queueing Algorithm" (1989).
Each source queues its documents in a new random order for every pass. A document's virtual finish
time is the source's cumulative word count, including that document, divided by the source's target
weight. Sorting by finish time interleaves the queues so that every prefix of the mix has the
target proportions. The mix is then truncated at the budget.

Only ids and sizes are shuffled, and both running totals are range-partitioned, so a large source
is distributed across many tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from dealmart.common import joins
from dealmart.common.ordering import with_running_total
from dealmart.common.scratch import materialize, workspace
from dealmart.errors import InvalidRequestError
from dealmart.llm.columns import (
    deduplicate_by_doc_id,
    make_unique_column_name,
    extract_words,
)

_CONTENT_COLUMNS = ("text", "source")


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    return struct("source").alias("source_key")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return (source, weight) rows, assigning the weights in `cycle` round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = docs.select("source").distinct()
    with_sort_keys = sources.selectExpr(
        "source", "source IS NULL AS is_null", "0 AS whole", "1 AS one"
    )
    ranked = with_running_total(with_sort_keys, "whole", ["is_null", "source"], "one")
    weight = lit([float(weight) for weight in cycle])[
        (col("running_total") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def _sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    return source_sizes.join(source_weights, "source_key", "left").fillna(
        {"weight": 0.0}
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by weight, redistributing excess from capped sources (water-filling)."""
    capacity = max_passes * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = least(capacity, words_per_weight * weight)
            return sources.select("source_key", "source_size", target.alias("target"))
        words_per_weight = (budget - capped_words) / uncapped_weight


def _schedule_documents(documents: DataFrame, budget: float, seed: int) -> DataFrame:
    """Return each document occurrence starting before its source's target, with its finish time."""
    n_passes = ceil(col("target") / col("source_size"))
    occurrences = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("pass_no", explode(sequence(lit(1), n_passes)))
        .withColumn("lot", xxhash64(lit(seed), "pass_no", "doc_id"))
    )
    with_totals = with_running_total(
        occurrences, "source_key", ["pass_no", "lot", "doc_id"], "size"
    )
    finish_time = col("running_total") / (col("target") / budget)
    return with_totals.filter("running_total - size < target").select(
        "doc_id", "size", "lot", finish_time.alias("finish"), lit(0).alias("whole")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each (`doc_id`, `text`, `source`) document appears in the mix.

    `weights` holds the (source, weight) rows used to allocate `budget` words, which defaults to the
    total word count. Each target is capped at `max_passes` times the source's size, and the excess
    is redistributed by weight. The mix never exceeds the budget, and deviates from each target by
    less than one document.

    Returns doc_id, size (words), source_size, target, taken (words, including repeats), source and
    offsets (the word offset in the mix of each occurrence of the document).

    A text that is null or has no words is never selected. A null source is treated like any other.
    A source without a positive, finite weight has target 0. The seed breaks ties, so results are
    deterministic. Rows with a null id are dropped, and the rest are deduplicated by id. Other
    columns are ignored, and empty input returns no rows.
    """
    if max_passes < 1 or (budget is not None and budget < 0):
        raise InvalidRequestError(
            "A mix needs a pass or more, and a budget that is not negative."
        )
    with_word_counts = docs.select(
        "doc_id", *_CONTENT_COLUMNS, size(extract_words(col("text"))).alias("size")
    )
    with workspace(docs.sparkSession) as persist:
        deduplicated = deduplicate_by_doc_id(with_word_counts, _CONTENT_COLUMNS)
        doc_sizes = persist(
            deduplicated.select("doc_id", _source_join_key(), col("size").cast("long"))
        )
        sources = persist(_sources(doc_sizes, weights))
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        targets = _allocate_budget(sources, budget, max_passes)
        documents = joins.join_lookup(
            doc_sizes, targets, "source_key", spread_by="doc_id"
        )

        scheduled = persist(_schedule_documents(documents, budget, seed))
        interleaved = with_running_total(
            scheduled, "whole", ["finish", "lot", "doc_id"], "size"
        )
        selected_by_doc = interleaved.filter(col("running_total") <= budget).groupBy(
            "doc_id"
        )
        offsets = selected_by_doc.agg(
            expr("sort_array(collect_list(running_total - size)) AS offsets")
        )
        plan = documents.join(offsets, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(offsets), 0) AS taken",
            "source_key.source",
            "coalesce(offsets, array()) AS offsets",
        )
        return materialize(plan)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents with all their columns, repeated and ordered according to `plan`."""
    id_column = make_unique_column_name(docs, "taken_id")
    offset_column = make_unique_column_name(docs, "offset")
    occurrences = plan.select("doc_id", explode("offsets")).toDF(
        id_column, offset_column
    )
    mixed = deduplicate_by_doc_id(docs, _CONTENT_COLUMNS).join(
        occurrences, col("doc_id") == col(id_column)
    )
    return mixed.orderBy(offset_column).drop(id_column, offset_column)
