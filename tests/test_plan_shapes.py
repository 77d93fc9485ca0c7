"""Tests for physical plan properties that performance at scale depends on."""

import re

import pytest

from dealmart import Feeds, Store
from dealmart.common import frames, joins
from dealmart.operators import typed
from dealmart.plans import adhoc, export, refresh, views
from dealmart.plans.delivery import Delivery
from dealmart.plans.extract import extract, merge_batch
from dealmart.queries import catalog
from dealmart.sources.exports import ExportFolder
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.table import VersionedTable
from tests.tables import collect_sorted_rows

QUERIES = catalog.discover_queries()


@pytest.fixture
def executed_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    ["typed_deals", "rep_bookings_by_year", "stage_velocity", "audit_broken_links"],
)
def test_payloads_are_scanned_once_and_not_parsed_in_filters(
    spark, sample_dir, executed_plan, name
):
    plan = executed_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"ReadSchema: .*payload", plan)) == 1
    assert not re.search(r"Filter .*from_json", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(is_deleted,0\)", plan)


def test_report_parses_only_required_fields(spark, sample_dir, executed_plan):
    plan = executed_plan(QUERIES["bookings_fiscal"](spark, sample_dir))
    assert "Closing_Date" in plan and "Deal_Name" not in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "name", ["module_counts", "run_report", "audit_unusable_feed_rows"]
)
def test_metadata_queries_prune_payload_column(spark, sample_dir, executed_plan, name):
    assert "payload" not in executed_plan(QUERIES[name](spark, sample_dir))


def test_ranking_applies_window_group_limit_before_shuffle(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(QUERIES["adhoc_window_rank"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_view_prunes_partitions_by_module(spark, sample_dir, tmp_path, executed_plan):
    store = Store(spark, tmp_path)
    for module in ("Deals", "Leads"):
        extract(store, Feeds(spark, sample_dir), [module])
    plan = executed_plan(typed.LEADS.read(store.records.read(), "id"))
    assert re.search(r"PartitionFilters: .*\(module#\d+ = Leads\)", plan)


def test_view_of_rewritten_module_skips_initial_files(spark, awkward_dir):
    store = Store.trial(spark, awkward_dir)
    initial_files = set(store.records.read().inputFiles())
    extract(store, Feeds(spark, awkward_dir), ["Deals"])
    assert initial_files.isdisjoint(views.view(store, "v_deals").inputFiles())
    for name in ("v_deals", "v_leads"):
        expected = collect_sorted_rows(
            typed.RECORD_VIEWS[name].read(store.records.read(), "id")
        )
        assert (
            expected
            and collect_sorted_rows(views.record_view(store, name, "id")) == expected
        )


def test_initial_rows_are_written_to_single_buckets_without_shuffle_or_sort(
    spark, awkward_dir, monkeypatch, capsys
):
    plans = []
    writer_limits = []
    original_write = KeyedTable._write
    config_key = "spark.sql.maxConcurrentOutputFileWriters"

    def spy_write(table, df, *layout):
        df.explain()
        plans.append(capsys.readouterr().out)
        writer_limits.append(int(spark.conf.get(config_key)))
        return original_write(table, df, *layout)

    monkeypatch.setattr(KeyedTable, "_write", spy_write)
    records = Store.trial(spark, awkward_dir).records
    expected = collect_sorted_rows(records.read())
    records.upsert(records.read().dropDuplicates(["module"]))
    assert "LeftAnti" in plans[-1] and "hashpartitioning" not in plans[-1]
    assert writer_limits[-1] > 1 and spark.conf.get(config_key) == "0"
    assert collect_sorted_rows(records.read()) == expected


def test_repeated_deletion_polls_do_not_shuffle_payloads(
    spark, awkward_dir, monkeypatch, configure, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = Store.trial(spark, awkward_dir).records
    deal = records.read().filter("module = 'Deals' AND is_deleted = 0").first()
    deletions_df = spark.createDataFrame(
        [("Deals", deal.id, run) for run in range(100)],
        "module string, id string, run_id long",
    )
    matched_df = Delivery.of(deletions=deletions_df).listed_in(records)
    matched_df.explain()
    assert re.search(r"BroadcastHashJoin .*LeftSemi", capsys.readouterr().out)
    assert matched_df.select(*records.schema.names).collect() == [deal]


def test_large_payload_file_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    # Generate synthetic payloads that compress poorly.
    payload_expr = (
        "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)))"
    )
    df = spark.range(0, 30_000, 1, 1).selectExpr(f"{payload_expr} AS payload")
    table = VersionedTable(spark, str(tmp_path), df.schema)
    table.replace(df)
    assert len(table.read().inputFiles()) == 1
    assert table.read().selectExpr("spark_partition_id()").distinct().count() > 1


def test_adhoc_query_parses_only_referenced_fields(spark, sample_dir, executed_plan):
    count_df = adhoc.run_select(
        Store(spark, sample_dir), "select count(*) from v_deals"
    )
    assert "payload" not in executed_plan(count_df)
    for name in ("adhoc_join", "adhoc_window_rank", "adhoc_semi_anti", "adhoc_having"):
        plan = executed_plan(QUERIES[name](spark, sample_dir))
        assert "Stage" in plan and not re.search("Deal_Name|Currency|Website", plan)


def test_snapshot_report_pushes_down_date_filter(spark, sample_dir, executed_plan):
    plan = executed_plan(QUERIES["snapshot_report"](spark, sample_dir))
    (scan,) = re.findall(r"FileScan .*amount_inr.*", plan)
    assert "EqualTo(snapshot_date,2026-04-06)" in scan


def test_view_counts_avoid_row_expansion(spark, sample_dir, executed_plan):
    plan = executed_plan(QUERIES["build_views"](spark, sample_dir))
    assert not re.search("distinct|gid#", plan)


def test_refresh_parses_deals_once(spark, awkward_dir, capsys):
    store = Store.trial(spark, awkward_dir)
    original_write = store.snapshots.replace_partitions
    store.snapshots.replace_partitions = (
        lambda df, days: df.explain() or original_write(df, days)
    )
    refresh.daily_refresh(store, Feeds(spark, awkward_dir))
    assert "from_json" not in capsys.readouterr().out.partition("InMemoryRelation")[0]


@pytest.mark.parametrize("run", [export.export_csv, export.export_json_bundle])
def test_export_caches_only_columns_used_by_aggregates(
    spark, awkward_dir, tmp_path, monkeypatch, run
):
    cached_cols, original_cached = [], frames.cached
    monkeypatch.setattr(
        frames,
        "cached",
        lambda df: cached_cols.extend(df.columns) or original_cached(df),
    )
    run(Store(spark, awkward_dir), ExportFolder(spark, tmp_path))
    assert "amount_inr" in cached_cols and not {
        "deal_name",
        "account_name",
        "currency",
    } & set(cached_cols)


def test_repeated_deletion_poll_does_not_read_stored_payloads(
    spark, awkward_dir, executed_plan
):
    store = Store.trial(spark, awkward_dir)
    feeds = Feeds(spark, awkward_dir)
    poll = Delivery.of(deletions=feeds.deletions)
    assert re.search(
        r"ReadSchema: .*payload", executed_plan(poll.listed_in(store.records))
    )
    merge_batch(store, poll)
    assert not re.search(
        r"ReadSchema: .*payload", executed_plan(poll.listed_in(store.records))
    )
