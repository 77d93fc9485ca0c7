"""Tests that materialized views stay consistent with their source views as records change."""

import pytest

from dealmart import Feeds, Store
from dealmart.errors import InvalidRequestError
from dealmart.operators import payloads, typed
from dealmart.plans import views
from dealmart.plans.extract import extract
from dealmart.plans.materialized import MaterializedView
from tests.tables import collect_sorted_rows


@pytest.fixture
def store(spark, awkward_dir):
    return Store.trial(spark, awkward_dir)


def is_read_from_materialized_view(store, name):
    return all(
        f"/views/{name}/" in path for path in views.view(store, name).inputFiles()
    )


def assert_equals_parsed_view(store, name):
    actual_df = views.view(store, name)
    expected_df = typed.RECORD_VIEWS[name].read(store.read_records())
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_every_record_view_can_be_materialized(store):
    assert views.materialize(store) == dict.fromkeys(typed.RECORD_VIEWS, "rebuilt")
    for name in typed.RECORD_VIEWS:
        assert is_read_from_materialized_view(store.reopen(), name)
        assert_equals_parsed_view(store, name)
    assert set(views.materialize(store).values()) == {"current"}


def test_stale_materialized_view_is_bypassed_until_refreshed(spark, awkward_dir, store):
    views.materialize(store, ["v_deals"])
    for run_id in (2, None):
        extract(store, Feeds(spark, awkward_dir), through_run=run_id)
    assert not is_read_from_materialized_view(store, "v_deals")
    assert views.refresh_materialized(store) == {"v_deals": "updated"}
    assert is_read_from_materialized_view(store, "v_deals")
    assert_equals_parsed_view(store, "v_deals")


def test_build_views_refreshes_materialized_view_after_compaction(
    spark, awkward_dir, store
):
    views.materialize(store, ["v_activities"])
    extract(store, Feeds(spark, awkward_dir))
    store.records.compact()
    views.build_views(store)
    assert is_read_from_materialized_view(store, "v_activities")
    assert_equals_parsed_view(store, "v_activities")
    assert not MaterializedView(store, "v_deals").exists()


def test_definition_change_invalidates_materialized_view(store, monkeypatch):
    views.materialize(store, ["v_leads"])
    monkeypatch.setitem(typed.LEADS.columns, "email", payloads.text("Subject"))
    assert not is_read_from_materialized_view(store, "v_leads")
    assert views.refresh_materialized(store) == {"v_leads": "rebuilt"}
    assert_equals_parsed_view(store, "v_leads")


def test_reports_on_materialized_view_use_predicate_pushdown(store, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    views.materialize(store, ["v_deals"])
    views.view(store, "v_bookings_fiscal").explain()
    plan = capsys.readouterr().out
    assert (
        "EqualTo(is_won,1)" in plan
        and "from_json" not in plan
        and "deal_name" not in plan
    )


def test_only_record_views_can_be_materialized(store):
    with pytest.raises(InvalidRequestError, match="v_users"):
        views.materialize(store, ["v_users"])
