"""End-to-end CLI tests, from an empty store to reports and exports."""

import json
from pathlib import Path

import pytest

from dealmart import Store
from dealmart.cli import main
from dealmart.session import SQL_DEFAULTS, build_session
from tests.tables import (
    change,
    read_files_recursively,
    append_table_files,
    make_sync_run,
    collect_sorted_rows,
)


@pytest.fixture
def dealmart(spark, tmp_path, capsys):
    won_fields = {
        "Stage": "Closed Won",
        "Amount": 5,
        "Exchange_Rate": 0.5,
        "Closing_Date": "2025-04-01",
    }
    feeds_dir = append_table_files(
        tmp_path / "feeds",
        change_feed=[
            change("Deals", "1", 1, Pipeline="Advisory", **won_fields),
            change("Deals", "2", 1, pos=2, Stage="Trial"),
        ],
        deleted_feed=[],
        sync_runs=[make_sync_run("Deals", 1)],
    )

    def run_cli(*args, status=0):
        assert (
            main(["--store", f"{tmp_path}/store", "--feeds", feeds_dir, *args], spark)
            == status
        )
        captured = capsys.readouterr()
        return (
            captured.err
            if status
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_cli


def test_refresh_query_and_export_end_to_end(dealmart, spark, tmp_path):
    dealmart("refresh", "2026-05-01")
    assert dealmart("sql", "select deal_id, amount_inr from v_pipeline_snapshot") == [
        {"deal_id": "2", "amount_inr": None}
    ]
    (monthly_row,) = dealmart(
        "query", "bookings_monthly_one_line", "business_line=Advisory"
    )
    assert (monthly_row["closing_month"], monthly_row["revenue_inr"]) == (
        "2025-04",
        10.0,
    )
    assert len(dealmart("rows", "v_deals", "--limit", "1")) == 1
    assert dealmart("export-csv", f"{tmp_path}/csv", "v_deals") == [
        {"view_name": "v_deals", "row_count": 2}
    ]
    dealmart("--save", f"{tmp_path}/saved", "query", "typed_deals")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/saved"), "id") == [
        ("1",),
        ("2",),
    ]


def test_maintenance_commands_preserve_query_results(dealmart, tmp_path):
    dealmart("extract")
    dealmart("materialize", "v_deals")
    append_table_files(
        tmp_path / "feeds", change_feed=[change("Deals", "2", 2, Stage="Closed Lost")]
    )
    for command in ("extract", "views", "compact", "views"):
        dealmart(command)
        assert dealmart("sql", "select sum(is_lost) as lost from v_deals") == [
            {"lost": 1}
        ]


def test_dry_run_reads_current_store_without_modifying_it(dealmart, tmp_path):
    dealmart("extract")
    files_before = read_files_recursively(tmp_path / "store")
    (snapshot_row,) = dealmart("query", "take_snapshot", "as_of=2026-05-02")
    assert (snapshot_row["snapshot_date"], snapshot_row["deal_id"]) == (
        "2026-05-02",
        "2",
    )
    assert "not a date" in dealmart(
        "query", "deal_win_model", "train_before=soon", status=1
    )
    assert read_files_recursively(tmp_path / "store") == files_before


def test_result_over_row_limit_requires_save_option(dealmart, monkeypatch):
    monkeypatch.setattr("dealmart.plans.views.MAX_ROW_LIMIT", 1)
    dealmart("extract")
    assert "--save" in dealmart("sql", "select * from records", status=1)


def test_republished_snapshot_appears_in_exports_and_streaming_totals(
    dealmart, tmp_path
):
    dealmart("republish", f"{tmp_path}/csv", f"{tmp_path}/json", "2026-05-01")
    (part_file,) = (tmp_path / "json" / "pipeline_history").glob("part-*")
    (totals,) = dealmart("stream", "snapshot-totals", "--show")
    assert (
        json.loads(part_file.read_text())["snapshot_date"]
        == totals["snapshot_date"]
        == "2026-05-01"
    )


def test_stream_ingest_populates_store(dealmart, spark, tmp_path):
    dealmart("stream", "ingest", "--files", "1")
    assert collect_sorted_rows(
        Store(spark, tmp_path / "store").records.read(), "id"
    ) == [("1",), ("2",)]


def test_stream_show_prints_output_table(dealmart):
    (yearly_row,) = dealmart("stream", "bookings", "--show")
    assert (yearly_row["fiscal_year"], yearly_row["revenue_inr"]) == ("FY2025-26", 10.0)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["views"], "run `extract` first"),
        (["snapshot"], "no deals view"),
        (["extract", "Invoices"], "No such module: Invoices"),
        (["sql", "drop view v_deals"], "must begin with SELECT"),
        (["query", "nothing"], "No such query"),
        (["query", "top_accounts", "m=3"], "takes n, not m"),
        (["query", "top_accounts", "n=few"], "whole number"),
    ],
)
def test_invalid_commands_report_error_without_writing(
    dealmart, tmp_path, arguments, message
):
    assert message in dealmart(*arguments, status=1)
    assert not Path(tmp_path / "store").exists()


def test_session_defaults_do_not_override_existing_config(spark):
    original_conf = spark.conf.getAll
    try:
        conf = build_session().conf
        assert conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
        assert conf.get("spark.sql.parquet.compression.codec") == "zstd"
    finally:
        for key in SQL_DEFAULTS.keys() - original_conf.keys():
            spark.conf.unset(key)
