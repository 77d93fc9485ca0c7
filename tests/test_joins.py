"""Tests for broadcast size checks and the salted lookup join."""

import pytest

from dealmart.common import joins
from dealmart.queries import analyses, audits, crosscheck
from tests.tables import assert_same_rows, connect_duckdb, make_df, collect_sorted_rows


@pytest.fixture
def nothing_fits(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert joins.measure_size(make_df(spark, [], "key string")).fits_broadcast
    assert joins.measure_size(
        make_df(spark, [("a", 1), (None, 2)], "key string, n int")
    ).fits_broadcast
    assert not joins.measure_size(
        make_df(spark, [("a" * 1000,)], "key string")
    ).fits_broadcast


def test_salted_join_distributes_skewed_key_across_partitions(
    spark, nothing_fits, many_partitions
):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE pmod(id, 3) WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("4", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = joins.join_lookup(skewed_df, lookup_df, "key", spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 6000 / 4


@pytest.mark.parametrize(
    "query",
    [analyses.resolve_owner, audits.audit_orphan_history, audits.audit_field_types],
)
def test_results_match_duckdb_with_broadcast_disabled(
    spark, awkward_dir, nothing_fits, query
):
    expected = (
        connect_duckdb(awkward_dir)
        .execute(crosscheck.statement(query.__name__))
        .fetchall()
    )
    assert_same_rows(query(spark, awkward_dir).collect(), expected)
