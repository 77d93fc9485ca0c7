"""Tests for versioned tables and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dealmart.common.scratch import iterate_until_converged, new_scratch_path
from dealmart.errors import ConcurrentWriteError
from dealmart.sources.schemas import schema
from dealmart.sources.table import PlainTable, VersionedTable
from tests.tables import read_files_recursively, make_df, collect_sorted_rows

TABLE_SCHEMA = schema(day="string", value="long")


@pytest.fixture
def open_table(spark, tmp_path):
    make_df(spark, [("01", 1), ("02", 2), ("03", 3)], TABLE_SCHEMA).write.parquet(
        f"{tmp_path}/initial"
    )
    initial_table = PlainTable(spark, f"{tmp_path}/initial", TABLE_SCHEMA)
    return lambda: VersionedTable(
        spark, f"{tmp_path}/table", TABLE_SCHEMA, "day", initial_table
    )


def test_missing_table_is_created_empty_with_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), TABLE_SCHEMA)
    assert not table.exists()
    table.create_if_missing()
    reopened = VersionedTable(spark, str(tmp_path), TABLE_SCHEMA)
    assert reopened.exists()
    assert (reopened.read().schema, reopened.read().count()) == (TABLE_SCHEMA, 0)


def test_replaces_only_specified_partitions(spark, open_table):
    open_table().replace_partitions(
        make_df(spark, [("02", 20), ("a/b", 40)], TABLE_SCHEMA), ["02", "a/b"]
    )
    open_table().replace_partitions(make_df(spark, [("02", 200)], TABLE_SCHEMA), ["02"])
    assert collect_sorted_rows(open_table().read()) == [
        ("01", 1),
        ("02", 200),
        ("03", 3),
        ("a/b", 40),
    ]


def test_empty_string_is_valid_partition_value(spark, open_table):
    for row in [("", 0), ("01", 10)]:
        open_table().replace_partitions(make_df(spark, [row], TABLE_SCHEMA), row[:1])
    assert collect_sorted_rows(open_table().read()) == [
        ("", 0),
        ("01", 10),
        ("02", 2),
        ("03", 3),
    ]


def test_replacing_partition_with_empty_df_deletes_its_rows(spark, open_table):
    open_table().replace_partitions(make_df(spark, [], TABLE_SCHEMA), ["01"])
    assert collect_sorted_rows(open_table().read()) == [("02", 2), ("03", 3)]
    open_table().replace_partitions(make_df(spark, [("02", 20)], TABLE_SCHEMA), ["02"])
    open_table().replace_partitions(make_df(spark, [], TABLE_SCHEMA), ["02"])
    assert collect_sorted_rows(open_table().read()) == [("03", 3)]


def test_self_overwrite_leaves_existing_files_unchanged(open_table, tmp_path):
    table = open_table()
    days = ["01", "02", "03"]
    table.replace_partitions(
        table.read().selectExpr("day", "value * 10 AS value"), days
    )
    previous_df = table.read()
    previous_files = read_files_recursively(tmp_path)
    table.replace_partitions(
        table.read().selectExpr("day", "value * 10 AS value"), days
    )
    assert collect_sorted_rows(table.read(), "value") == [(100,), (200,), (300,)]
    assert collect_sorted_rows(previous_df, "value") == [(10,), (20,), (30,)]
    assert previous_files.items() <= read_files_recursively(tmp_path).items()
    (superseded,) = table.superseded_folders()
    assert all(
        superseded in path for path in previous_df.inputFiles() if "write=" in path
    )


def test_failed_write_leaves_table_unchanged(open_table):
    failing_expr = "IF(value = 3, raise_error('stop'), 0L) AS value"
    failing_df = open_table().read().selectExpr("day", failing_expr)
    with pytest.raises(PySparkException, match="stop"):
        open_table().replace_partitions(failing_df, ["01", "02", "03"])
    assert collect_sorted_rows(open_table().read()) == [("01", 1), ("02", 2), ("03", 3)]


def test_concurrent_write_fails_to_prevent_lost_update(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    second_writer.read()
    first_writer.replace_partitions(make_df(spark, [("01", 10)], TABLE_SCHEMA), ["01"])
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace_partitions(
            make_df(spark, [("02", 20)], TABLE_SCHEMA), ["02"]
        )
    assert collect_sorted_rows(open_table().read()) == [
        ("01", 10),
        ("02", 2),
        ("03", 3),
    ]


def test_commit_metadata_persists_across_writes(spark, open_table):
    open_table().replace_partitions(
        make_df(spark, [], TABLE_SCHEMA), ["01"], progress=7
    )
    open_table().replace_partitions(make_df(spark, [], TABLE_SCHEMA), ["02"])
    assert open_table().commit.notes == {"progress": 7}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_path).parent == Path(checkpoint_dir)
    assert scratch_path != new_scratch_path(spark, "test")


def test_iteration_cleans_up_previous_scratch_dirs(spark):
    checkpoint_dir = Path(new_scratch_path(spark, "test").removeprefix("file:")).parent
    work_dir_counts = []

    def step(df, _materialize):
        work_dir_counts.append(len(list(checkpoint_dir.glob("_work-*"))))
        return df.selectExpr("id + 1 AS id")

    assert collect_sorted_rows(
        iterate_until_converged(spark.range(1), step, lambda df: df.first().id == 4)
    ) == [(4,)]
    assert work_dir_counts == [2] * 4 and not list(checkpoint_dir.glob("_work-*"))


def test_finds_latest_commit_for_any_version_count(spark, tmp_path):
    for version in range(1, 20):
        VersionedTable(spark, str(tmp_path), TABLE_SCHEMA)._publish({"last": version})
        commit = VersionedTable(spark, str(tmp_path), TABLE_SCHEMA).commit
        assert (commit.version, commit.notes) == (version, {"last": version})
