import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from dealmart.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from tests.llm.texts import BLANK_TEXTS, collect_by_id, with_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents from five sources containing 6000, 1000, 400, 100 and 0 words."""
    sizes_by_source = {
        "large": [5, 15] * 300,
        None: [10] * 100,
        "small": [10] * 40,
        "tiny": [25] * 4,
    }
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows += [(text, source) for text in BLANK_TEXTS for source in ("large", "blank")]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], SOURCE_DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("large", 1.0), (None, 2.0), ("small", 1.0), ("tiny", 3.0), ("blank", 3.0)]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


@pytest.fixture(scope="module")
def plan(corpus, weights):
    return collect_by_id(plan_mix(corpus, weights))


def test_excess_budget_from_capped_sources_is_fully_redistributed(plan):
    # `small` is initially allocated 750 of 7500 words. It only reaches its cap after the excess
    # from `tiny` and `blank` is redistributed.
    targets = {row.source: row.target for row in plan.values()}
    assert targets == {
        "blank": 0,
        "tiny": 300,
        "small": 1200,
        None: 3000,
        "large": 3000,
    }


def test_each_source_is_within_one_document_of_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row.source].append(row)
        assert row.taken == row.size * len(row.offsets) <= 3 * row.size
    for rows in rows_by_source.values():
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
    assert 7500 - 25 < sum(row.taken for row in plan.values()) <= 7500


def test_offsets_are_contiguous_and_every_prefix_matches_target_proportions(plan):
    schedule = sorted((offset, row) for row in plan.values() for offset in row.offsets)
    assert [offset for offset, _ in schedule] == [
        0,
        *accumulate(row.size for _, row in schedule[:-1]),
    ]
    words_by_source = Counter()
    for offset, row in schedule:
        words_by_source[row.source] += row.size
        assert words_by_source[row.source] == pytest.approx(
            (offset + row.size) * row.target / 7500, abs=30
        )


def test_plan_is_unaffected_by_duplicate_rows_and_partitioning(
    corpus, weights, plan, many_partitions
):
    duplicated_docs = (
        corpus.union(corpus)
        .union(corpus.selectExpr("NULL", "text", "source"))
        .repartition(5)
    )
    assert (
        collect_by_id(
            plan_mix(
                with_conflicting_columns(duplicated_docs, "size", "target", "weight"),
                weights,
            )
        )
        == plan
    )


def test_documents_are_returned_in_plan_order(corpus, weights):
    docs = with_conflicting_columns(corpus.union(corpus), "offset", "offsets", "taken")
    plan = plan_mix(docs, weights, budget=900, seed=4)
    schedule = sorted(
        (offset, row.doc_id) for row in plan.collect() for offset in row.offsets
    )
    mixed = apply_mix_plan(docs, plan)
    assert mixed.columns == docs.columns
    assert [row.doc_id for row in mixed.collect()] == [doc_id for _, doc_id in schedule]


def test_oversized_budget_uses_max_passes_for_every_weighted_source(spark):
    docs = spark.createDataFrame(
        [(1, "w " * 300_000, "a"), (2, "w", "b"), (3, "w", "c")], SOURCE_DOCS_SCHEMA
    )
    weights = spark.createDataFrame(
        [("a", 0.3), ("b", float("nan")), ("absent", 1.0)], WEIGHTS_SCHEMA
    )
    plan = collect_by_id(plan_mix(docs, weights, budget=1e9, max_passes=2))
    assert [plan[n].taken for n in (1, 2, 3)] == [600_000, 0, 0]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    docs = spark.createDataFrame(
        [(1, "", source) for source in sources[::-1] * 2], SOURCE_DOCS_SCHEMA
    )
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1,)))
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(rows)
