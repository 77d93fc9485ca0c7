"""Tests for the error bounds of approximate results and for field audits on edge-case JSON."""

import json
import random
from bisect import bisect_left, bisect_right

import pytest

from dealmart.operators import deal_sizes, inventory
from dealmart.queries import analyses, audits, crosscheck, inputs
from dealmart.sources.schemas import FIELD_CATALOG, RECORDS
from tests.tables import connect_duckdb, make_df, make_record, collect_sorted_rows


def assert_percentiles(result_df, deals_df):
    amounts_by_pipeline = {}
    for row in deals_df.filter("is_won = 1 AND amount_inr IS NOT NULL").collect():
        amounts_by_pipeline.setdefault(row.pipeline, []).append(row.amount_inr)
    rows = result_df.collect()
    assert sorted(map(str, amounts_by_pipeline)) == sorted(
        str(row.pipeline) for row in rows
    )
    for pipeline, count, *estimates in rows:
        amounts = sorted(amounts_by_pipeline[pipeline])
        tolerance = count / 1000 + 1
        assert count == len(amounts) and estimates == sorted(estimates)
        for percent, estimate in zip(deal_sizes.PERCENTS, estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= count * percent / 100
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_stored_deal_percentiles_are_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    deals_df = inputs.deals(spark, folder, *deal_sizes.DEAL_COLUMNS)
    assert_percentiles(analyses.deal_size_percentiles(spark, folder), deals_df)


def test_percentiles_are_within_tolerance_beyond_sketch_capacity(spark):
    rng = random.Random(5)
    rows = [(1, "big", rng.lognormvariate(12, 2) - 1e4) for _ in range(60_000)] + [
        (1, None, 0.0)
    ]
    deals_df = make_df(spark, rows, "is_won int, pipeline string, amount_inr double")
    assert_percentiles(deal_sizes.percentiles(deals_df), deals_df)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_cardinality_is_within_tolerance_of_exact_counts(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = (
        connect_duckdb(folder)
        .execute(crosscheck.statement("exact_field_cardinality"))
        .fetchall()
    )
    estimated = audits.field_cardinality(spark, folder).collect()
    assert sorted(tuple(row[:3]) for row in estimated) == sorted(
        row[:3] for row in exact
    )
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact)):
        assert estimated_row[3] == pytest.approx(exact_row[3], rel=0.03, abs=1)


def test_cardinality_is_within_tolerance_beyond_sketch_capacity(spark):
    records_df = spark.range(150_000).selectExpr(
        "'Leads' AS module",
        "0 AS is_deleted",
        "to_json(struct(string(id DIV 2) AS A)) AS payload",
    )
    catalog_df = make_df(spark, [("Leads", "A", 1, "text")], FIELD_CATALOG)
    (row,) = inventory.field_cardinality(records_df, catalog_df).collect()
    assert (row.filled, row.distinct_values) == (
        150_000,
        pytest.approx(75_000, rel=0.03),
    )


def test_duplicate_json_key_counts_once_and_stringified_object_is_not_a_lookup(spark):
    payloads = [
        '{"A":{},"A":null}',
        '{"A":null,"A":{}}',
        json.dumps({"A": "{}"}),
        '{"A":{},"B":"{"}',
    ]
    records_df = make_df(
        spark, [make_record("Leads", payload, payload) for payload in payloads], RECORDS
    )
    catalog_df = make_df(spark, [("Leads", "A", 51, "lookup")], FIELD_CATALOG)
    assert collect_sorted_rows(inventory.field_inventory(records_df, catalog_df)) == [
        ("Leads", "A", 4, 3, 0.75, True, False),
        ("Leads", "B", 1, 1, 0.25, False, False),
    ]
    assert collect_sorted_rows(inventory.field_types(records_df, catalog_df)) == [
        ("Leads", "A", "lookup", 3, 1)
    ]
