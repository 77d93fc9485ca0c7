"""Tests for views, snapshots and the scheduled refresh."""

import json
from datetime import date

import pytest

from dealmart import Feeds, Store
from dealmart.errors import InvalidRequestError, MissingTableError
from dealmart.plans import refresh, views
from dealmart.plans.extract import extract
from dealmart.plans.snapshot import take_snapshot
from tests.tables import (
    change,
    create_data_folder,
    make_deal,
    make_deletion,
    read_files_recursively,
    append_table_files,
    make_sync_run,
    collect_sorted_rows,
)


@pytest.fixture
def folder(tmp_path):
    return create_data_folder(
        tmp_path,
        crm_records=[
            make_deal("1", "Trial", 25_000_000),
            make_deal("2", "Prospects"),
            make_deal("3", None),
        ],
        deal_snapshots=[{"snapshot_date": "2026-04-30", "deal_id": "old"}],
        change_feed=[
            change("Deals", "4", 1, Stage="Trial"),
            change("Deals", "1", 2, Stage="Closed Won"),
            change("Deals", "4", 4, Stage="Closed Lost"),
        ],
        deleted_feed=[make_deletion("Deals", "2", 3)],
        sync_runs=[
            make_sync_run("Deals", 1),
            make_sync_run("Deals", 2, False),
            make_sync_run("Deals", 3),
            make_sync_run("Deals", 4),
        ],
    )


def collect_snapshot_keys(store):
    return collect_sorted_rows(
        store.reopen().snapshots.read(), "snapshot_date", "deal_id"
    )


def fail(*_args, **_options):
    raise OSError("stopped")


def test_all_views_are_queryable_and_match_reported_sizes(spark, awkward_dir):
    files_before = read_files_recursively(awkward_dir)
    sizes = collect_sorted_rows(views.build_views(Store(spark, awkward_dir)))
    view_dfs = {name: spark.table(name) for name in views.view_names()}
    assert sizes == [
        (name, df.count(), len(df.columns)) for name, df in view_dfs.items()
    ]
    assert len(sizes) == 13
    assert read_files_recursively(awkward_dir) == files_before


def test_rebuild_replaces_views_and_creates_snapshot_table(
    spark, awkward_dir, tmp_path
):
    views.build_views(Store(spark, awkward_dir))
    store = Store(
        spark, append_table_files(tmp_path, crm_records=[make_deal("only", "Trial")])
    )
    views.build_views(store)
    assert collect_sorted_rows(spark.table("v_deals"), "id") == [("only",)]
    assert (
        store.reopen().snapshots.exists()
        and spark.table("v_pipeline_snapshot").isEmpty()
    )


def test_views_and_snapshots_require_records_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no records table"):
        views.build_views(Store(spark, tmp_path))
    with pytest.raises(MissingTableError, match="no deals view"):
        take_snapshot(Store(spark, tmp_path))
    assert read_files_recursively(tmp_path) == {}


def test_snapshot_defaults_to_today_and_reports_in_crore(spark, folder):
    start_date = date.today().isoformat()
    report = take_snapshot(Store(spark, folder))
    assert report.as_of in (start_date, date.today().isoformat())
    assert (report.open_deals, report.value_cr, report.days) == (2, 2.5, 2)


def test_snapshot_rerun_overwrites_partition_even_with_empty_result(spark, folder):
    store = Store(spark, folder)
    for _ in range(2):
        take_snapshot(store, "2026-05-01")
        assert collect_snapshot_keys(store) == [
            ("2026-04-30", "old"),
            ("2026-05-01", "1"),
            ("2026-05-01", "2"),
        ]
    extract(store, Feeds(spark, folder))
    report = take_snapshot(store, date(2026, 5, 1))
    assert (report.open_deals, report.value_cr, report.days) == (0, 0.0, 1)
    assert collect_snapshot_keys(store) == [("2026-04-30", "old")]


def test_refresh_rejects_invalid_date_before_writing(spark, folder):
    files_before = read_files_recursively(folder)
    with pytest.raises(InvalidRequestError, match="YYYY-MM-DD"):
        refresh.daily_refresh(Store(spark, folder), Feeds(spark, folder), "2026-02-30")
    assert read_files_recursively(folder) == files_before


def test_refresh_stops_at_first_failure_and_completes_on_rerun(
    spark, folder, monkeypatch
):
    append_table_files(
        folder, change_feed=[change("Deals", "5", 4, pos=2, Stage="Trial")]
    )
    store = Store(spark, folder)
    feeds = Feeds(spark, folder)
    with monkeypatch.context() as patched:
        patched.setattr(refresh.views, "build_views", fail)
        with pytest.raises(OSError, match="stopped"):
            refresh.daily_refresh(store, feeds, "2026-05-04")
    assert collect_snapshot_keys(store) == [("2026-04-30", "old")]

    reports = refresh.daily_refresh(store.reopen(), feeds, "2026-05-04")
    assert collect_snapshot_keys(store) == [("2026-04-30", "old"), ("2026-05-04", "5")]
    assert reports["views"]["v_deals"] == 4
    entries = refresh.RefreshLog(store).read().collect()
    assert [entry.event for entry in entries] == [
        *["start", "extract", "failed"],
        *["start", "extract", "views", "snapshot", "end"],
    ]
    assert json.loads(entries[2].detail) == {"stage": "views", "error": "stopped"}


def test_snapshot_view_includes_new_date_after_refresh(spark, folder):
    append_table_files(
        folder, change_feed=[change("Deals", "5", 4, pos=2, Stage="Trial")]
    )
    refresh.daily_refresh(Store(spark, folder), Feeds(spark, folder), "2026-05-04")
    assert collect_sorted_rows(spark.table("v_pipeline_snapshot"), "deal_id") == [
        ("5",),
        ("old",),
    ]


def test_backlog_snapshots_each_complete_run_across_failures_and_reruns(
    spark, folder, monkeypatch
):
    expected = [
        ("2026-04-30", "old"),
        *[("2026-05-01", deal_id) for deal_id in "124"],
        ("2026-05-03", "4"),
    ]
    store = Store(spark, folder)
    feeds = Feeds(spark, folder)
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "extract", fail)
        with pytest.raises(OSError, match="stopped"):
            refresh.process_backlog(store, feeds)
    assert collect_snapshot_keys(store) == expected
    assert len(refresh.process_backlog(store.reopen(), feeds)) == 3
    assert refresh.process_backlog(store.reopen(), feeds) == ["2026-05-04"]
    assert collect_snapshot_keys(store) == expected


def test_trial_store_inherits_extract_progress(spark, folder):
    feeds = Feeds(spark, folder)
    extract(Store(spark, folder), feeds)
    assert refresh.process_backlog(Store.trial(spark, folder), feeds) == ["2026-05-04"]
