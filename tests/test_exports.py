"""Tests that read exports back with Spark and with Python's standard CSV and JSON readers."""

import csv
import itertools
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dealmart import Feeds, Store
from dealmart.common import files
from dealmart.errors import InvalidRequestError, MissingTableError
from dealmart.operators import typed
from dealmart.plans import export, refresh, views
from dealmart.queries import reports, serving
from dealmart.sources.exports import ExportFolder
from tests.tables import (
    change,
    create_data_folder,
    make_deal,
    read_files_recursively,
    make_df,
    collect_sorted_rows,
)

CELL_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "'",
    "NULL",
    "ü🚀",
    "\x00",
    "﻿",
    " ",
]
CELLS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(CELL_FRAGMENTS, repeat=n)
]


def parts(folder):
    return sorted(Path(folder).rglob("part-*"))


def read_csv_rows(folder):
    rows = []
    for part_file in parts(folder):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_rows(folder):
    return [
        json.loads(line)
        for part_file in parts(folder)
        for line in part_file.read_bytes().splitlines()
    ]


@pytest.fixture
def target(spark, tmp_path):
    return ExportFolder(spark, tmp_path / "exports")


def test_csv_round_trip_preserves_cell_values(spark, target):
    cells = [*CELLS, "x" * 40_000]
    df = make_df(spark, [(cell, cell) for cell in cells], "first string, last string")
    path = target.write_csv("cells", df)
    assert sorted(tuple(row.values()) for row in read_csv_rows(path)) == sorted(
        zip(cells, cells)
    )
    assert collect_sorted_rows(
        target.read_csv(["cells"], df.schema)
    ) == collect_sorted_rows(df)


def test_csv_serializes_data_types_in_expected_format(spark, target):
    df = make_df(
        spark,
        [("007", date(2025, 4, 1), datetime(2025, 3, 31, 20, 30), 1 / 3, None, "")],
        "id string, day date, time timestamp, value double, absent string, empty string",
    )
    (part_file,) = parts(target.write_csv("types", df))
    assert (
        part_file.read_text().splitlines()[1]
        == f"007,2025-04-01,2025-03-31 20:30:00,{1 / 3},,"
    )
    assert collect_sorted_rows(target.read_csv(["types"], df.schema)) == [
        (*collect_sorted_rows(df)[0][:5], None)
    ]


def test_exports_all_rows_and_columns_of_every_view(spark, awkward_dir):
    store = Store(spark, awkward_dir)
    expected = [
        (name, ",".join(views.view(store, name).columns), row_count)
        for name, row_count in collect_sorted_rows(views.row_counts(store))
    ]
    assert (
        collect_sorted_rows(serving.export_csv_all_views(spark, awkward_dir))
        == expected
    )
    assert (
        "v_marketing_expense",
        "id,name,owner_name,raw_payload,modified_time",
        0,
    ) in expected


def test_rejects_unknown_view_before_writing(spark, awkward_dir, target):
    with pytest.raises(InvalidRequestError, match="v_notes.*v_accounts, v_activities"):
        export.export_csv(Store(spark, awkward_dir), target, ["v_deals", "v_notes"])
    assert not Path(target.folder).exists()


def test_previous_export_is_replaced_only_after_successful_write(
    spark, tmp_path, target
):
    for name in ("first", "second"):
        store = Store(
            spark,
            create_data_folder(tmp_path / name, crm_records=[make_deal(name, "Trial")]),
        )
        export.export_csv(store, target, ["v_deals"])
        assert [row["id"] for row in read_csv_rows(f"{target.folder}/v_deals")] == [
            name
        ]
    failing_df = spark.range(9).selectExpr("string(assert_true(id < 8, 'stop'))")
    with pytest.raises(PySparkException, match="stop"):
        target.write_csv("v_deals", failing_df)
    assert [row["id"] for row in read_csv_rows(f"{target.folder}/v_deals")] == [
        "second"
    ]
    assert [row["id"] for row in read_csv_rows(f"{target.folder}/_superseded")] == [
        "first"
    ]
    assert {path.name for path in Path(target.folder).iterdir()} == {
        "v_deals",
        "_superseded",
    }


def test_previous_export_is_restored_when_commit_fails(spark, target):
    path = target.write_json("numbers", spark.range(1))
    with pytest.raises(Exception, match="missing"):
        target._put_in_place(f"{target.folder}/missing", "numbers")
    assert read_json_rows(path) == [{"id": 0}]


def test_refresh_republishes_every_dataset_to_same_path(spark, tmp_path):
    won_fields = {
        "Stage": "Closed Won",
        "Amount": 7,
        "Exchange_Rate": 2,
        "Closing_Date": "2026-04-10",
    }
    folder = create_data_folder(
        tmp_path,
        crm_records=[
            make_deal("1", "Trial", 5, Pipeline="P"),
            make_deal("2", "Trial", 20, Pipeline="P"),
        ],
        change_feed=[change("Deals", "1", 1, Pipeline="P", **won_fields)],
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(serving.refresh_and_republish(spark, folder))
    }
    assert len(actual) == 50
    expected = {
        ("csv", "v_deals"): [(2, 25.0), (2, 23.5)],
        ("csv", "v_bookings_fiscal"): [(0, None), (1, 3.5)],
        ("csv", "v_pipeline_snapshot"): [(0, None), (1, 20.0)],
        ("json", "v_deals"): [(2, 25.0), (2, 23.5)],
        ("json", "open_pipeline"): [(1, 25.0), (1, 20.0)],
        ("json", "pipelines"): [(1, None), (1, 3.5)],
        ("json", "meta"): [(1, None), (1, None)],
    }
    assert {
        key: [actual["before", *key], actual["after", *key]] for key in expected
    } == expected


def test_publish_parses_each_payload_once(spark, tmp_path, monkeypatch):
    parsed_views = []
    original_record_view = views.record_view

    def spy_record_view(store, name, *columns):
        parsed_views.append(name)
        return original_record_view(store, name, *columns)

    monkeypatch.setattr(views, "record_view", spy_record_view)
    boundary_dates = {
        "Closing_Date": "0001-01-01",
        "Last_Activity_Time": "9999-12-31T23:59:59Z",
    }
    records = [make_deal("1", "Trial", 5, **boundary_dates)]
    store = Store(spark, create_data_folder(tmp_path / "store", crm_records=records))
    targets = [ExportFolder(spark, tmp_path / name) for name in ("csv", "bundle")]
    csv_paths, json_paths = refresh.publish(store, *targets)
    assert sorted(parsed_views) == sorted(typed.RECORD_VIEWS)
    for (row,) in (
        read_csv_rows(csv_paths["v_deals"]),
        read_json_rows(json_paths["v_deals"]),
    ):
        assert row["closing_date"] == "0001-01-01"
        assert row["last_activity_time"] == "9999-12-31 23:59:59"
    assert (
        sorted(path.name for path in (tmp_path / "csv").iterdir()) == views.view_names()
    )


def test_snapshot_and_exports_reuse_parsed_deals(
    spark, tmp_path, awkward_dir, monkeypatch
):
    snapshot_input_files, export_input_files = [], []
    original_take_snapshot = refresh.take_snapshot
    original_write_csv = ExportFolder.write_csv

    def spy_take_snapshot(store, day, deals):
        snapshot_input_files.extend(deals.inputFiles())
        return original_take_snapshot(store, day, deals)

    def spy_write_csv(target, name, df):
        if name == "v_deals":
            export_input_files.extend(df.inputFiles())
        return original_write_csv(target, name, df)

    monkeypatch.setattr(refresh, "take_snapshot", spy_take_snapshot)
    monkeypatch.setattr(ExportFolder, "write_csv", spy_write_csv)
    store = Store.trial(spark, awkward_dir)
    feeds = Feeds(spark, awkward_dir)
    targets = [ExportFolder(spark, tmp_path / name) for name in ("csv", "bundle")]
    refresh.refresh_and_publish(store, feeds, *targets, "2026-04-13")
    assert export_input_files and sorted(snapshot_input_files) == sorted(
        export_input_files
    )
    assert not any(files.exists(spark, path) for path in export_input_files)


def test_snapshot_is_saved_when_export_target_is_invalid(spark, awkward_dir):
    store = Store.trial(spark, awkward_dir)
    invalid_target = ExportFolder(spark, "nowhere:/exports")
    with pytest.raises(Py4JJavaError, match="No FileSystem for scheme"):
        refresh.refresh_and_publish(
            store,
            Feeds(spark, awkward_dir),
            invalid_target,
            invalid_target,
            "2031-01-01",
        )
    assert store.snapshots.read().filter("snapshot_date = '2031-01-01'").count() > 0


def test_json_totals_sum_first_available_monetary_column(spark, target):
    empty_first_partition_df = spark.range(0, 4, 1, 4).filter("id > 1")
    datasets = {
        "late": empty_first_partition_df.selectExpr(
            "9 AS won_inr", "id / 2 AS value_inr"
        ),
        "nulls": empty_first_partition_df.selectExpr(
            "double(NULL) AS revenue_inr", "9 AS won_inr"
        ),
        "moneyless": empty_first_partition_df,
        "empty": spark.range(0),
    }
    for name, df in datasets.items():
        target.write_json(name, df)
    assert collect_sorted_rows(export.json_totals(target, datasets)) == [
        ("empty", 0, None),
        ("late", 2, 2.5),
        ("moneyless", 2, None),
        ("nulls", 2, None),
    ]


def test_failed_refresh_publishes_nothing(spark, tmp_path, awkward_dir, target):
    store = Store.trial(spark, awkward_dir)
    missing_feeds = Feeds(spark, tmp_path)
    with pytest.raises(MissingTableError):
        refresh.refresh_and_publish(store, missing_feeds, target, target)
    assert not Path(target.folder).exists()


def test_json_bundle_preserves_order_and_nulls(
    spark, awkward_dir, target, many_partitions
):
    store = Store(spark, awkward_dir)
    files_before = read_files_recursively(awkward_dir)
    bundle = {
        name: read_json_rows(path)
        for name, path in export.export_json_bundle(store, target).items()
    }
    ordered_queries = {
        "bookings_fiscal": reports.bookings_fiscal,
        "bookings_monthly": reports.bookings_monthly_total,
        "open_pipeline": reports.open_funnel,
        "pipelines": reports.business_line_totals,
        "reps": reports.rep_bookings_by_year,
    }
    for name, query in ordered_queries.items():
        assert bundle[name] == [
            row.asDict() for row in query(spark, awkward_dir).collect()
        ]
    deal_columns = tuple(views.view(store, "v_deals").columns)
    assert {tuple(row) for row in bundle["v_deals"]} == {deal_columns}
    (meta,) = bundle["meta"]
    assert meta["row_counts"] == dict(views.row_counts(store).collect())
    assert (meta["currency"], meta["fiscal_year"]) == ("INR", "April-March")
    assert len(bundle) == 12
    assert read_files_recursively(awkward_dir) == files_before
