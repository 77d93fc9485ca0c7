import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from dealmart.common import scratch
from dealmart.llm import top_k as search
from dealmart.llm.top_k import top_k
from tests.llm.texts import with_conflicting_columns


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(list(rows), f"id long, vector array<{element_type}>")


def brute_force_top_k(queries, items, k, skip_own_id=False):
    expected = []
    for query_id, query in queries:
        candidates = (
            item for item in items if not (skip_own_id and item[0] == query_id)
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), item_id)
            for item_id, vector in candidates
        )
        expected += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:k], 1)
        ]
    return sorted(expected)


def collect_top_k(*args, **settings):
    return sorted(map(tuple, top_k(*args, **settings).collect()))


def test_matches_brute_force_across_blocks_with_skew_and_ties(spark, many_partitions):
    rng = np.random.default_rng(0)
    scaled = rng.normal(size=(900, 12)) * np.geomspace(8, 1, 12)
    items = (scaled * rng.lognormal(size=(900, 1))).astype(int).tolist()
    items += [items[0]] * 400 + [[0] * 12] * 9 + rng.integers(-1, 2, (200, 12)).tolist()
    items = list(enumerate(rng.permutation(items).tolist()))
    queries = [*items[::25], (-1, [0] * 12)]
    settings = {"skip_own_id": True, "query_block": 7, "item_block": 300}
    result = collect_top_k(
        vectors(spark, queries), vectors(spark, items), 6, **settings
    )
    assert result == brute_force_top_k(queries, items, 6, skip_own_id=True)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    plans, original_write = [], scratch._through

    def explain_and_write(df, folder):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_through", explain_and_write)
    return plans


def generate_equal_norm_vectors(count):
    return list(
        enumerate(np.random.default_rng(2).choice([-1, 1], (count, 16)).tolist())
    )


def test_vectors_are_not_broadcast(spark, written_plans):
    items = generate_equal_norm_vectors(400)
    input_dfs = vectors(spark, items[::10]), vectors(spark, items)
    assert collect_top_k(
        *input_dfs, 3, query_block=20, item_block=100
    ) == brute_force_top_k(items[::10], items, 3)
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput.*", "".join(written_plans)
    )
    broadcast_columns = set(re.findall(r"(\w+)#", "".join(broadcast_inputs)))
    assert broadcast_columns and not broadcast_columns & {"vector", "queries", "items"}


def test_tile_batches_over_multiple_passes_match_brute_force(
    spark, written_plans, monkeypatch
):
    monkeypatch.setattr(search, "_span", lambda *_: 3)
    items = generate_equal_norm_vectors(900)
    input_dfs = vectors(spark, items[::10]), vectors(spark, items)
    result = collect_top_k(
        *input_dfs, 5, skip_own_id=True, query_block=4, item_block=110
    )
    assert result == brute_force_top_k(items[::10], items, 5, skip_own_id=True)
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in written_plans) == 3


def test_tile_batch_size_is_bounded_and_preserves_parallelism():
    tile_size = search._PATCH_COMPONENTS // 7
    assert [search._span(n, tile_size, cores=4) for n in (0, 16, 144, 10**9)] == [
        1,
        1,
        3,
        7,
    ]
    assert search._span(10**9, 2 * search._PATCH_COMPONENTS, cores=4) == 1


def test_low_norm_items_rank_first_when_all_scores_are_negative(spark):
    items = list(
        enumerate((np.random.default_rng(1).integers(1, 99, (60, 3)) / 4).tolist())
    )
    queries = [(0, [-1.0, -2.5, -0.25])]
    input_dfs = vectors(spark, queries, "double"), vectors(spark, items, "float")
    assert collect_top_k(*input_dfs, 9, item_block=4) == brute_force_top_k(
        queries, items, 9
    )


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0, 3.0]), (2, [4.0]), (3, [])]
    invalid_rows = [
        (None, [9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
    ]
    df = with_conflicting_columns(
        vectors(spark, valid_rows * 2 + invalid_rows, "double"), "norm", "floor"
    )
    assert collect_top_k(df, df, 20, skip_own_id=True) == brute_force_top_k(
        valid_rows, valid_rows, 20, True
    )


def test_empty_queries_or_items_return_no_rows(spark):
    nonempty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        collect_top_k(nonempty_df, empty_df, 3)
        == collect_top_k(empty_df, nonempty_df, 3)
        == []
    )


def test_prunes_item_blocks_whose_norm_is_too_low_for_every_query(spark):
    items_df = spark.createDataFrame(
        [(0, 9.0), (1, 6.0), (2, 4.0), (3, 1.0)], ["item_block", "norm"]
    )
    queries_df = spark.createDataFrame(
        [(0, 2.0, 8.0), (0, 1.0, 7.0), (1, 1.0, 5.0), (2, 1.0, 6.5)],
        ["query_block", "norm", "floor"],
    )
    tiles = search._find_remaining_tiles(queries_df, items_df).collect()
    assert sorted(map(tuple, tiles)) == [(0, 1), (0, 2), (1, 1)]


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    df = vectors(spark, [(1, [2**40 + 1, 0]), (2, [2**20 + 1, 5])])
    score = (2**40 + 1) * (2**20 + 1)
    assert collect_top_k(df, df, 1, skip_own_id=True) == [
        (1, 1, 2, score),
        (2, 1, 1, score),
    ]
    with pytest.raises(PySparkException, match="overflow"):
        top_k(df, df, 1)
