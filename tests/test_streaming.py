"""Tests for streaming jobs with late-arriving data, failures and replayed batches."""

import pytest
from pyspark.errors import StreamingQueryException

from dealmart import Feeds, Store
from dealmart.plans.extract import apply_tombstones
from dealmart.plans.snapshot import take_snapshot
from dealmart.streaming.bookings import BookingsStream
from dealmart.streaming.ingest import IngestStream
from dealmart.streaming.snapshot_totals import SnapshotTotalsStream
from dealmart.streaming.stage_changes import StageChangeStream
from tests.tables import (
    change,
    connect_duckdb,
    create_data_folder,
    make_deal,
    make_deletion,
    append_table_files,
    collect_sorted_rows,
)

JOBS = [
    "stream_ingest",
    "stream_bookings_fiscal",
    "stream_stage_changes",
    "stream_snapshot_totals",
]


def open_job(spark, name, folder):
    """Create the named streaming job using only the files in `folder`."""
    store = Store(spark, folder)
    job_dir = f"{folder}/job"
    changes_df, deletions_df = map(
        Feeds(spark, folder).stream, ("change_feed", "deleted_feed")
    )
    if name == "stream_ingest":
        return IngestStream(store, changes_df, deletions_df, job_dir)
    if name == "stream_stage_changes":
        return StageChangeStream(store.records.read(), changes_df, job_dir)
    if name == "stream_bookings_fiscal":
        return BookingsStream(store.records.read(), changes_df, deletions_df, job_dir)
    return SnapshotTotalsStream(store, job_dir)


def run_job_to_completion(spark, name, folder):
    job = open_job(spark, name, folder)
    job.start().awaitTermination()
    return collect_sorted_rows(job.result())


def fail_after_writing(spark, name, folder):
    job = open_job(spark, name, folder)
    original_on_batch = job.on_batch

    def write_then_fail(batch_df, batch_id):
        original_on_batch(batch_df, batch_id)
        raise OSError("stopped")

    job.on_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.start().awaitTermination()


def test_tombstone_applies_to_late_arriving_record(spark, tmp_path, any_delta_size):
    folder = create_data_folder(tmp_path, deleted_feed=[make_deletion("Deals", "1", 2)])
    assert run_job_to_completion(spark, "stream_ingest", folder) == []
    for run_id, is_deleted, expected_run_id in [(2, 1, 2), (3, 0, 3), (1, 0, 3)]:
        append_table_files(folder, change_feed=[change("Deals", "1", run_id)])
        (row,) = run_job_to_completion(spark, "stream_ingest", folder)
        assert row[-2:] == (f"run {expected_run_id}", is_deleted)


def test_bookings_retract_redated_reopened_and_deleted_deals(
    spark, tmp_path, any_delta_size
):
    deals = [make_deal(deal_id, "Closed Won", 10, "2024-05-01") for deal_id in "123"]
    folder = create_data_folder(tmp_path, crm_records=deals)
    assert run_job_to_completion(spark, "stream_bookings_fiscal", folder) == [
        ("FY2024-25", 3, 30.0, 10.0)
    ]
    append_table_files(
        folder,
        change_feed=[
            change("Deals", "1", 1, Stage="Closed Won", Closing_Date="2025-05-01"),
            change("Deals", "2", 1, pos=2, Stage="Trial", Closing_Date="2024-05-01"),
        ],
        deleted_feed=[make_deletion("Deals", "3", 1)],
    )
    assert run_job_to_completion(spark, "stream_bookings_fiscal", folder) == [
        ("FY2025-26", 1, None, None)
    ]


def test_deleted_extreme_amounts_do_not_affect_totals(spark, tmp_path):
    amounts = {"1": 0.07, "2": 1e300, "3": "1e999"}
    deals = [
        make_deal(deal_id, "Closed Won", amount, "2024-05-01")
        for deal_id, amount in amounts.items()
    ]
    deletions = [make_deletion("Deals", deal_id, 1) for deal_id in "23"]
    folder = create_data_folder(tmp_path, crm_records=deals, deleted_feed=deletions)
    assert run_job_to_completion(spark, "stream_bookings_fiscal", folder) == [
        ("FY2024-25", 1, 0.07, 0.07)
    ]


def test_late_arriving_version_corrects_subsequent_stage_change(spark, tmp_path):
    folder = create_data_folder(
        tmp_path,
        crm_records=[make_deal("1", "Prospects", is_deleted=1)],
        change_feed=[change("Deals", "1", 10, Stage="Trial")],
    )
    transition = ("1", "Prospects", "Trial")
    assert run_job_to_completion(spark, "stream_stage_changes", folder) == [
        (10, 1, 1, *transition)
    ]
    append_table_files(folder, change_feed=[change("Deals", "1", 9, Stage="Trial")])
    assert run_job_to_completion(spark, "stream_stage_changes", folder) == [
        (9, 1, 1, *transition)
    ]


def test_single_run_processes_backlog_one_file_per_batch(spark, tmp_path):
    folder = create_data_folder(tmp_path, change_feed=[change("Deals", "1", 2)])
    append_table_files(
        folder, change_feed=[change("Deals", "1", 1), change("Deals", "2", 1, pos=2)]
    )
    feeds = Feeds(spark, folder)
    streams = (
        feeds.stream(name, files_per_batch=1)
        for name in ("change_feed", "deleted_feed")
    )
    job = IngestStream(Store(spark, folder), *streams, f"{folder}/job")
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert collect_sorted_rows(job.result(), "id", "extracted_at") == [
        ("1", "run 2"),
        ("2", "run 1"),
    ]


def test_snapshot_totals_reflect_new_and_overwritten_snapshots(spark, tmp_path):
    folder = create_data_folder(
        tmp_path,
        crm_records=[make_deal("1", "Trial", 10)],
        deal_snapshots=[
            {"snapshot_date": f"2026-05-0{n}", "deal_id": "old"} for n in (1, 2)
        ],
        deleted_feed=[make_deletion("Deals", "1", 1)],
    )

    def snapshot_and_collect_totals(*days):
        for day in days:
            take_snapshot(Store(spark, folder), f"2026-05-0{day}")
        rows = run_job_to_completion(spark, "stream_snapshot_totals", folder)
        return [
            (int(day[-1]), deal_count, value)
            for day, _, _, deal_count, value, _ in rows
        ]

    assert snapshot_and_collect_totals(3) == [(1, 1, None), (2, 1, None), (3, 1, 10.0)]
    assert snapshot_and_collect_totals(2, 3) == [
        (1, 1, None),
        (2, 1, 10.0),
        (3, 1, 10.0),
    ]
    apply_tombstones(Store(spark, folder), Feeds(spark, folder).deletions)
    assert snapshot_and_collect_totals(3) == [(1, 1, None), (2, 1, 10.0)]
