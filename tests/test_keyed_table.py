"""Tests for upsert results against a reference dict, and for scans, shuffles and rewrites."""

import random
import re
import shutil

import pytest

from dealmart.common import joins
from dealmart.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from dealmart.sources.schemas import schema
from dealmart.sources.table import PlainTable
from tests.tables import assert_same_rows, make_df, collect_sorted_rows

TABLE_SCHEMA = schema(part="string", id="string", value="long")
KEY_COLUMNS = ["part", "id"]


@pytest.fixture(params=["part", None], ids=["partitioned", "plain"])
def open_table(spark, tmp_path, request, configure):
    configure({BUCKETS_SETTING: "3"})
    return lambda: KeyedTable(
        spark, str(tmp_path), TABLE_SCHEMA, KEY_COLUMNS, request.param
    )


def upsert(table, *rows):
    return table.upsert(make_df(table.spark, rows, TABLE_SCHEMA))


def make_range_df(spark, start, end, value):
    return spark.range(start, end).selectExpr(
        "IF(pmod(id, 2) = 0, 'a', 'b/c') AS part",
        "string(id) AS id",
        f"{value}L AS value",
    )


def test_random_upserts_match_reference_dict(open_table):
    rng, expected = random.Random(3), {}
    keys = [
        (partition, key) for partition in ("a", "A", "b/c=d") for key in ("", "1", "01")
    ]
    for step in range(7):
        updates = dict.fromkeys(rng.sample(keys, 3), step or None)
        upsert(open_table(), *((*key, value) for key, value in updates.items()))
        expected |= updates
        assert_same_rows(
            open_table().read().collect(), [(*key, v) for key, v in expected.items()]
        )


def test_read_plan_has_no_join_or_shuffle(open_table, capsys):
    for value in range(3):
        upsert(open_table(), ("a", "1", value))
    open_table().read().explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_upsert_creates_table_and_rewrites_no_buckets(open_table):
    upsert(open_table())
    assert open_table().exists() and collect_sorted_rows(open_table().read()) == []
    upsert(open_table(), ("a", "1", 1))
    folders_before = open_table().commit.folders
    upsert(open_table())
    assert open_table().commit.folders == folders_before
    assert collect_sorted_rows(open_table().read()) == [("a", "1", 1)]


def test_upsert_rewrites_only_affected_buckets(spark, open_table):
    table = open_table()
    table.upsert(make_range_df(spark, 0, 200, value=1))
    folders_before = table.commit.folders
    upsert(table, ("a", "0", 2))
    assert (
        sum(
            folders_before[name] != folders
            for name, folders in table.commit.folders.items()
        )
        == 1
    )
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 199),
        (2, 1),
    ]


def test_large_upsert_uses_multiple_passes_without_shuffling_existing_rows(
    spark, open_table, monkeypatch, capsys
):
    table, written_dfs = open_table(), []
    table.upsert(make_range_df(spark, 0, 200, value=1))
    original_write = table._write
    monkeypatch.setattr("dealmart.common.joins.BROADCAST_LIMIT_BYTES", 8000)
    monkeypatch.setattr(
        table,
        "_write",
        lambda rows, *args: written_dfs.append(rows) or original_write(rows, *args),
    )
    table.upsert(make_range_df(spark, 100, 230, value=2))
    _, *rewritten_dfs = written_dfs
    assert len(rewritten_dfs) > 1
    for rewritten_df in rewritten_dfs:
        rewritten_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 100),
        (2, 130),
    ]


def test_upsert_skips_key_size_check_when_known_size_fits_broadcast(
    spark, open_table, monkeypatch
):
    table = open_table()
    changes_df = make_range_df(spark, 100, 230, value=2)
    table.upsert(make_range_df(spark, 0, 200, value=1))
    monkeypatch.setattr(
        table, "_key_sizes", lambda *_: pytest.fail("The keys were measured.")
    )
    table.upsert(changes_df, joins.measure_size(changes_df))
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 100),
        (2, 130),
    ]


def test_initial_rows_migrate_to_buckets_per_partition(spark, tmp_path, any_delta_size):
    make_range_df(spark, 0, 60, value=1).write.parquet(f"{tmp_path}/initial")
    initial_table = PlainTable(spark, f"{tmp_path}/initial", TABLE_SCHEMA)
    table = KeyedTable(
        spark, f"{tmp_path}/table", TABLE_SCHEMA, KEY_COLUMNS, "part", initial_table
    )
    upsert(table, ("a", "0", 2))
    assert all(name.startswith("a/") for name in table.commit.folders)
    upsert(table, ("a", "2", 2), ("b/c", "1", 2), ("new", "1", 2))
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, 57),
        (2, 4),
    ]


def test_compaction_changes_file_layout_and_preserves_rows(
    spark, open_table, configure
):
    table = open_table()
    for start in (0, 50, 100):
        table.upsert(make_range_df(spark, start, start + 100, value=start))
    rows = collect_sorted_rows(table.read())
    configure({BUCKETS_SETTING: "5"})
    table.compact()
    assert table.commit.buckets == 5
    assert len(table.read().inputFiles()) == len(table.commit.folders)
    table.upsert(make_range_df(spark, 0, 50, value=0))
    assert collect_sorted_rows(table.read()) == rows


def test_changed_since_returns_changes_while_files_are_retained(open_table):
    table = open_table()
    upsert(table, ("a", "1", 1), ("a", "2", 1))
    upsert(table, ("a", "1", 2), ("a", "3", 2))
    upsert(table, ("a", "1", 3))
    table.compact()
    assert collect_sorted_rows(table.changed_since(1)) == [("a", "1", 3), ("a", "3", 2)]
    assert collect_sorted_rows(table.changed_since(2)) == [("a", "1", 3)]
    assert collect_sorted_rows(table.changed_since(3)) == []
    shutil.rmtree(table.superseded_folders()[0])
    assert table.changed_since(0) is None
