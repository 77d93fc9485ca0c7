"""Tests for the extract job, validated against a row-by-row replay of the feeds."""

import json
from pathlib import Path

import pytest

from dealmart import Feeds, Store
from dealmart.config import MODULES
from dealmart.errors import InvalidRequestError, MissingTableError
from dealmart.plans import extract as job
from dealmart.queries import crosscheck
from tests import awkward
from tests.tables import (
    assert_same_rows,
    change,
    connect_duckdb,
    create_data_folder,
    make_deletion,
    read_files_recursively,
    append_table_files,
    make_sync_run,
    make_record,
    collect_sorted_rows,
)

STATE_COLUMNS = ("module", "id", "payload", "extracted_at", "is_deleted")


def replay_row_by_row(tables):
    records_by_key = {
        (row["module"], row["id"]): dict(row) for row in tables["crm_records"]
    }
    events = [
        ((row["run_id"], 0, row["page_no"], row["pos"]), row)
        for row in tables["change_feed"]
    ]
    events += [((row["run_id"], 1), row) for row in tables["deleted_feed"]]
    for _, row in sorted(events, key=lambda event: event[0]):
        key = (row["module"], row["id"])
        if row["module"] not in MODULES or row["id"] is None:
            continue
        if "payload" in row:
            records_by_key[key] = {**row, "is_deleted": 0}
        elif key in records_by_key and row["module"] != "DealHistory":
            records_by_key[key]["is_deleted"] = 1
    return [
        tuple(row[name] for name in STATE_COLUMNS) for row in records_by_key.values()
    ]


def run_extract(spark, data_dir, *args, **options):
    return job.extract(Store(spark, data_dir), Feeds(spark, data_dir), *args, **options)


def collect_store_tables(store):
    return [
        collect_sorted_rows(table.read())
        for table in (store.records, store.users, store.sync_state)
    ]


@pytest.fixture
def small(tmp_path):
    return create_data_folder(
        tmp_path,
        crm_records=[
            make_record("Deals", "kept"),
            make_record("Deals", "binned"),
            make_record("Deals", "revived", is_deleted=1),
            make_record("Leads", "binned"),
        ],
        change_feed=[
            change(
                "Deals", "revived", 1, Modified_Time="", Change_Log_Time__s="logged"
            ),
            change("Deals", "new", 1, pos=2),
            change("Deals", "new", 1, pos=2),
            change("Deals", None, 1, pos=3),
            change("deals", "x", 1),
            change("Leads", "new", 1),
        ],
        deleted_feed=[
            make_deletion("Deals", "binned", 1),
            make_deletion("Deals", "never landed", 1),
        ],
        user_feed=[{"id": "u", "payload": "{}", "run_id": 1, "extracted_at": "run 1"}],
        sync_runs=[make_sync_run("Deals", 1), make_sync_run("Leads", 1)],
    )


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_batch_merge_matches_row_by_row_replay(spark, tmp_path, any_delta_size, seed):
    data_dir = awkward.write(tmp_path, seed)
    run_extract(spark, data_dir)
    stored_rows = collect_sorted_rows(
        Store(spark, data_dir).records.read(), *STATE_COLUMNS
    )
    assert_same_rows(stored_rows, replay_row_by_row(awkward.tables(seed)))


def test_incremental_extract_matches_batch_and_is_idempotent(
    spark, awkward_dir, any_delta_size
):
    feeds = Feeds(spark, awkward_dir)
    batch_store = Store.trial(spark, awkward_dir)
    incremental_store = Store.trial(spark, awkward_dir)
    job.extract(batch_store, feeds)
    for run_id in (1, 3, None):
        job.extract(incremental_store.reopen(), feeds, through_run=run_id)
    assert collect_store_tables(incremental_store.reopen()) == collect_store_tables(
        batch_store
    )
    for full in (False, True):
        job.extract(incremental_store.reopen(), feeds, full=full)
    assert collect_store_tables(incremental_store.reopen()) == collect_store_tables(
        batch_store
    )


def test_extract_returns_report_and_writes_tables(spark, small):
    report = run_extract(spark, small)
    by_module = {entry.module: entry for entry in report.modules}
    assert by_module["Deals"] == job.ModuleReport(
        "Deals", "full", 2, live=3, newly_deleted=1
    )
    assert by_module["Notes"] == job.ModuleReport(
        "Notes", "full", 0, live=0, newly_deleted=0
    )
    assert report.unusable_rows == 2
    store = Store(spark, small)
    deals_df = store.records.read().filter("module = 'Deals'")
    assert collect_sorted_rows(deals_df, "id", "modified_time", "is_deleted") == [
        ("binned", None, 1),
        ("kept", None, 0),
        ("new", None, 0),
        ("revived", "logged", 0),
    ]
    assert collect_sorted_rows(
        store.sync_state.read(), "module", "watermark", "records_seen"
    ) == [
        ("Deals", "2026-05-01T02:00:00+05:30", 2),
        ("Leads", "2026-05-01T02:00:00+05:30", 1),
    ]


def test_incremental_extract_reads_only_new_runs_and_rewrites_only_affected_partitions(
    spark, small
):
    run_extract(spark, small)
    files_before = set(Store(spark, small).records.read().inputFiles())
    append_table_files(
        small,
        change_feed=[change("Leads", "later", 2)],
        sync_runs=[make_sync_run("Leads", 2)],
    )
    fetched = {
        entry.module: (entry.mode, entry.fetched)
        for entry in run_extract(spark, small).modules
    }
    assert (fetched["Deals"], fetched["Leads"]) == (("delta", 0), ("delta", 1))
    files_after = set(Store(spark, small).records.read().inputFiles())
    assert files_before != files_after and all(
        "module=Leads" in path for path in files_before ^ files_after
    )
    (deals_report,) = run_extract(spark, small, ["Deals"], full=True).modules
    assert (deals_report.mode, deals_report.fetched, deals_report.newly_deleted) == (
        "full",
        2,
        0,
    )


def test_saved_watermark_determines_sync_mode_regardless_of_writer(
    spark, small, caplog
):
    saved_watermark = "2026-04-06T01:00:00Z"
    new_watermark = make_sync_run("Deals", 1)["started_at"]
    append_table_files(
        small, sync_state=[{"module": "Deals", "watermark": saved_watermark}]
    )
    with caplog.at_level("INFO", logger="dealmart"):
        report = job.extract(
            Store.trial(spark, small), Feeds(spark, small), ["Deals", "Leads"]
        )
    assert report.pulls == [
        job.PullReport(1, "Deals", "delta", saved_watermark, 2, new_watermark),
        job.PullReport(1, "Leads", "full", None, 1, new_watermark),
    ]
    assert [entry.mode for entry in report.modules] == ["full", "delta"]
    assert f"Run 1, Deals (delta since {saved_watermark}): 2 fetched" in caplog.messages

    full_report = run_extract(spark, small, ["Deals"], full=True)
    assert full_report.pulls == [
        job.PullReport(1, "Deals", "full", None, 2, new_watermark)
    ]
    assert collect_sorted_rows(Store(spark, small).sync_state.read(), "watermark") == [
        (new_watermark,)
    ]


def test_incomplete_pull_merges_pages_without_advancing_watermark(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        change_feed=[change("Deals", "1", 1)],
        sync_runs=[make_sync_run("Deals", 1, finished=False)],
    )
    run_extract(spark, data_dir)
    assert collect_sorted_rows(Store(spark, data_dir).records.read(), "id") == [("1",)]
    assert Store(spark, data_dir).sync_state.read().isEmpty()
    append_table_files(
        data_dir,
        change_feed=[change("Deals", "1", 1), change("Deals", "2", 1, page_no=2)],
    )
    run_extract(spark, data_dir)
    assert collect_sorted_rows(Store(spark, data_dir).records.read(), "id") == [
        ("1",),
        ("2",),
    ]


def test_extracts_only_requested_modules_but_always_includes_users(spark, small):
    run_extract(spark, small, ["Leads", "Leads"])
    store = Store(spark, small)
    assert collect_sorted_rows(store.records.read().filter("id = 'new'"), "module") == [
        ("Leads",)
    ]
    assert collect_sorted_rows(store.sync_state.read(), "module") == [("Leads",)]
    assert collect_sorted_rows(store.users.read(), "id") == [("u",)]


def test_rejects_unknown_module_before_writing(spark, small):
    files_before = read_files_recursively(small)
    with pytest.raises(InvalidRequestError, match="deals.*Leads, Contacts"):
        run_extract(spark, small, ["Leads", "deals"])
    assert read_files_recursively(small) == files_before


def test_failed_records_write_does_not_advance_watermarks(spark, small, monkeypatch):
    def fail_publish(*_args, **_kwargs):
        raise OSError("stopped")

    store = Store(spark, small)
    rows_before = collect_sorted_rows(store.records.read())
    monkeypatch.setattr(store.records, "_publish", fail_publish)
    with pytest.raises(OSError, match="stopped"):
        job.extract(store, Feeds(spark, small))
    assert collect_sorted_rows(store.reopen().records.read()) == rows_before
    assert store.reopen().sync_state.read().isEmpty()
    run_extract(spark, small)
    assert store.reopen().records.read().count() == 6


def test_initial_extract_creates_all_tables_from_empty_feeds(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    job.extract(store, Feeds(spark, create_data_folder(tmp_path / "feeds")))
    store = store.reopen()
    assert store.records.exists() and store.users.exists() and store.sync_state.exists()
    assert collect_store_tables(store) == [[], [], []]


def test_missing_feed_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="sync_runs"):
        run_extract(spark, tmp_path)
    assert list(Path(tmp_path).iterdir()) == []


def test_tombstones_only_set_soft_delete_flag(spark, small):
    store = Store(spark, small)
    rows_before = collect_sorted_rows(store.records.read().drop("is_deleted"))
    outcomes_df = job.apply_tombstones(store, Feeds(spark, small).deletions)
    assert collect_sorted_rows(outcomes_df, "id", "outcome") == [
        ("binned", "flagged"),
        ("never landed", "unknown"),
    ]
    updated_df = store.reopen().records.read()
    assert collect_sorted_rows(updated_df.drop("is_deleted")) == rows_before
    assert collect_sorted_rows(updated_df.filter("is_deleted = 1"), "module", "id") == [
        ("Deals", "binned"),
        ("Deals", "revived"),
    ]


def test_merge_newest_versions_orders_by_parsed_timestamp(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        crm_records=[
            make_record(
                "Deals", "1", Modified_Time="2026-01-01T23:00:00-05:00", v="stored"
            )
        ],
        change_feed=[
            change(
                "Deals", "1", 1, Modified_Time="2026-01-02T09:00:00+05:30", v="older"
            ),
            change(
                "Deals", "2", 1, pos=2, Modified_Time="2026-01-01", v="first of a tie"
            ),
            change(
                "Deals",
                "2",
                2,
                Modified_Time="2026-01-01T00:00:00.9Z",
                v="last of a tie",
            ),
            change("Deals", "2", 3, Modified_Time="soon", v="unreadable"),
        ],
    )
    for _ in range(2):
        job.merge_newest_versions(
            Store(spark, data_dir), Feeds(spark, data_dir).changes
        )
        latest_rows = collect_sorted_rows(
            Store(spark, data_dir).records.read(), "id", "payload"
        )
        assert [json.loads(payload)["v"] for _, payload in latest_rows] == [
            "stored",
            "last of a tie",
        ]


def test_merge_newest_versions_matches_duckdb_at_any_delta_size(
    spark, awkward_dir, any_delta_size
):
    store = Store.trial(spark, awkward_dir)
    job.merge_newest_versions(store, Feeds(spark, awkward_dir).changes)
    expected = (
        connect_duckdb(awkward_dir)
        .execute(crosscheck.statement("merge_newest_version"))
        .fetchall()
    )
    assert_same_rows(store.records.read().collect(), expected)


def test_reads_json_lines_feeds_and_fails_on_malformed_input(spark, tmp_path):
    payload = '{"Amount": 1.50, "Modified_Time": "2026-05-01"}'
    metadata_fields = '"run_id": 1, "page_no": 1, "pos": 1, "extracted_at": "run 1"'
    lines = {
        "change_feed": f'{{"module": "Deals", "id": "1", {metadata_fields}, "payload": {payload}}}',
        "deleted_feed": "",
        "sync_runs": json.dumps(make_sync_run("Deals", 1)),
    }
    for name, line in lines.items():
        (tmp_path / f"{name}.json").write_text(line)
    run_extract(spark, tmp_path)
    expected = [("Deals", "1", payload, "2026-05-01", "run 1", 0)]
    assert collect_sorted_rows(Store(spark, tmp_path).records.read()) == expected

    # Simulate a truncated JSON line.
    (tmp_path / "change_feed.json").write_text(lines["change_feed"][:-9])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        run_extract(spark, tmp_path, full=True)
    assert collect_sorted_rows(Store(spark, tmp_path).records.read()) == expected
