"""Tests for window computations that split large groups, validated against plain Python."""

import random
import statistics
from itertools import accumulate, groupby

import pytest

from dealmart.common import ordering
from dealmart.operators import history
from tests.tables import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    group_keys = ["hot"] * 30 + [None] * 8 + [f"small {n}" for n in range(22)]
    sort_keys = rng.sample(range(9999), 900)
    return [
        (rng.choice(group_keys), sort_key, rng.randint(0, 5)) for sort_key in sort_keys
    ]


def sort_and_group(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("large_group_rows", [1, 40, ordering.LARGE_GROUP_ROWS])
def test_with_previous_matches_reference_at_any_split_threshold(
    spark, rows, large_group_rows
):
    df = make_df(spark, rows, "key string, place int, value int")
    lagged_df = ordering.with_previous(
        df, "key", ["place"], ["place"], large_group_rows
    )
    expected = [
        (row[1], previous_row and previous_row[1])
        for group in sort_and_group(rows)
        for previous_row, row in zip([None, *group], group)
    ]
    assert_same_rows(lagged_df.select("place", "previous.place").collect(), expected)


def test_duplicates_stay_consecutive_when_they_fill_a_slice(spark):
    df = make_df(
        spark, [("a", sort_key) for sort_key in range(4)] * 50, "key string, place int"
    )
    lagged_df = ordering.with_previous(
        df, "key", ["place"], ["place"], large_group_rows=1
    )
    transitions_df = lagged_df.filter("previous.place IS DISTINCT FROM place").select(
        "place", "previous.place"
    )
    assert_same_rows(transitions_df.collect(), [(0, None), (1, 0), (2, 1), (3, 2)])


def test_small_groups_are_shuffled_once(spark, rows, capsys):
    df = make_df(spark, rows, "key string, place int, value int")
    lagged_df = ordering.with_previous(df, "key", ["place"], ["place"])
    lagged_df.collect()
    lagged_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("partitioning(") == 1


def test_running_total_across_slices(spark, rows):
    df = make_df(spark, rows, "key string, place int, value int")
    totals_df = ordering.with_running_total(df, "key", ["place"], "value")
    expected = [
        (*row, running_total, sum(row[2] for row in group))
        for group in sort_and_group(rows)
        for row, running_total in zip(group, accumulate(row[2] for row in group))
    ]
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("count", [600, 601])
def test_median_is_exact_for_distinct_durations(spark, count):
    rng = random.Random(count)
    durations = [rng.uniform(-5, 90) for _ in range(count)]
    history_rows = [("hot", "Trial", duration) for duration in [*durations, None]]
    history_rows += [
        ("hot", "Untimed", None),
        ("migrated", "Trial", 1e6),
        (None, "Trial", 1e6),
    ]
    df = make_df(
        spark,
        history_rows,
        "deal_id string, stage_raw string, stage_duration_days double",
    )
    assert_same_rows(
        history.velocity(df).collect(),
        [
            (
                "Trial",
                count + 1,
                count,
                statistics.fmean(durations),
                statistics.median(durations),
            ),
            ("Untimed", 1, 0, None, None),
        ],
    )
