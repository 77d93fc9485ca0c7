"""Tests for raw API response ingestion. All bodies, including truncated ones, are synthetic."""

import json
from itertools import count

import pytest

from dealmart import Store
from dealmart.operators import chains
from dealmart.plans.extract import apply_tombstones
from dealmart.plans.landing import extract_pages, land_pages
from dealmart.queries import crosscheck, ingestion
from dealmart.sources.feeds import Feeds
from dealmart.sources.schemas import API_PAGES, DELETED_FEED
from tests.tables import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    append_table_files,
    collect_sorted_rows,
)


def make_response_body(data, next_token=None):
    info = {"more_records": next_token is not None, "next_page_token": next_token}
    return json.dumps({"data": data, "info": info})


def responses(spark, rows):
    response_rows = [
        (response_id, pull_id, "Deals", token, status, body, f"response {response_id}")
        for response_id, (pull_id, token, status, body) in enumerate(rows, start=1)
    ]
    return make_df(spark, response_rows, API_PAGES)


def make_page_chain(pull_id, num_pages, final_next_token):
    tokens = [None, *(f"t{n}" for n in range(1, num_pages)), final_next_token]
    token_pairs = zip(tokens, tokens[1:])
    return [
        (pull_id, token, 200, make_response_body([{}, {}], next_token))
        for token, next_token in token_pairs
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_landed_records_match_duckdb(spark, request, data):
    def index_by_position(rows):
        return {
            tuple(row[:2]): (*row[2:4], json.loads(row[4]), *row[5:]) for row in rows
        }

    data_dir = request.getfixturevalue(data)
    landed = ingestion.land_pages(spark, data_dir).collect()
    expected = (
        connect_duckdb(data_dir)
        .execute(crosscheck.statement("landed_records"))
        .fetchall()
    )
    assert len(landed) == len(expected) > 0
    assert index_by_position(landed) == index_by_position(expected)


def test_quarantines_unusable_elements_and_responses(spark, tmp_path):
    elements = [{"id": "1"}, {"name": "no id"}, None, '{"id":"in a string"}', {"id": 2}]
    rows = [
        (1, None, 200, make_response_body([{"id": "first try"}])),
        (1, None, 200, make_response_body(elements)),
        (1, None, 200, make_response_body(elements)[:-3]),
        (1, "a", 500, make_response_body([{"id": "3"}])),
        (2, None, 304, None),
    ]
    landed = land_pages(responses(spark, rows), str(tmp_path))
    assert collect_sorted_rows(landed.records, "response_id", "pos", "id") == [
        (2, 1, "1"),
        (2, 5, "2"),
    ]
    assert collect_sorted_rows(landed.rejected_elements, "pos") == [(2,), (3,), (4,)]
    assert collect_sorted_rows(landed.rejected_responses, "response_id", "reason") == [
        (1, "superseded"),
        (3, "malformed"),
        (4, "failed"),
        (5, "nothing_new"),
    ]


def test_preserves_unusual_module_names(spark, tmp_path):
    modules = ["", " ", "007", "a/b=c", "Deals", "deals", "unknown", "x" * 1000]
    rows = [
        (n, n, module, None, 200, make_response_body([{"id": "1"}]), "")
        for n, module in enumerate(modules)
    ]
    landed = land_pages(make_df(spark, rows, API_PAGES), str(tmp_path))
    assert collect_sorted_rows(landed.records, "response_id", "module") == list(
        enumerate(modules)
    )


def test_validates_mixed_long_and_short_pagination_chains(spark):
    long_length = chains.SHORT_PULL_TOKENS + 44
    rows = [
        *make_page_chain(1, long_length, None),
        *make_page_chain(2, long_length, "lost"),
        *make_page_chain(3, long_length, "t17"),
        *make_page_chain(4, chains.SHORT_PULL_TOKENS, "t1"),
        *make_page_chain(5, long_length, None)[1:],
        *make_page_chain(6, 1, "lost"),
    ]
    assert collect_sorted_rows(
        chains.validate_pagination_chains(responses(spark, rows))
    ) == [
        (1, "complete", long_length, 2 * long_length, f"t{long_length - 1}"),
        (2, "broken", long_length, 2 * long_length, "lost"),
        (3, "loop", long_length, 2 * long_length, f"t{long_length - 1}"),
        (4, "loop", 256, 512, "t255"),
        (5, "broken", 0, 0, None),
        (6, "broken", 1, 2, "lost"),
    ]


def test_pointer_doubling_alone_matches_duckdb(spark, awkward_dir):
    actual = chains.validate_pagination_chains(
        Feeds(spark, awkward_dir).responses, short_pull_tokens=0
    ).collect()
    expected = (
        connect_duckdb(awkward_dir)
        .execute(crosscheck.statement("walk_page_chains"))
        .fetchall()
    )
    assert_same_rows(actual, expected)
    assert {row.outcome for row in actual} == {"complete", "broken", "loop"}


def test_preserves_json_number_literals(spark, tmp_path):
    element = '{"id":12345678.90,"A":12345678901234567.89,"B":[1e400,-0,{"c":1.0}],"D":"\\"1.50"}'
    body = f'{{"data": [ {element}, 2.50 ], "info": {{"count": 2}}}}'
    landed = land_pages(responses(spark, [(1, None, 200, body)]), str(tmp_path))
    assert collect_sorted_rows(landed.records, "id", "payload") == [
        ("12345678.90", element)
    ]
    assert collect_sorted_rows(landed.rejected_elements, "payload") == [("2.50",)]


def make_response(response_id, pull_id, token, body, month=5):
    values = (
        response_id,
        pull_id,
        "Deals",
        token,
        200,
        body,
        f"2026-0{month}-01T12:0{response_id}:00Z",
    )
    return dict(zip(API_PAGES.names, values))


@pytest.fixture
def merge_pages(spark, tmp_path):
    """Provide a function that appends rows, runs the job, and returns records and sync state."""
    run_counter = count()

    def run(**tables):
        feeds = Feeds(spark, append_table_files(tmp_path, **tables))
        extract_pages(
            Store(spark, tmp_path), feeds, f"{tmp_path}/landed/{next(run_counter)}"
        )
        store = Store(spark, tmp_path)
        records_df = store.records.read().selectExpr(
            "id", "substr(extracted_at, 16, 1)", "is_deleted"
        )
        return collect_sorted_rows(records_df), collect_sorted_rows(
            store.sync_state.read(), "watermark", "records_seen"
        )

    return run


def test_merges_all_landed_pages_but_advances_watermark_only_for_complete_pulls(
    merge_pages,
):
    first_page = make_response(
        1, 1, None, make_response_body([{"id": "1"}, {"id": "2"}], "next")
    )
    assert merge_pages(api_pages=[first_page]) == ([("1", "1", 0), ("2", "1", 0)], [])
    remaining_pages = [
        make_response(2, 1, "next", make_response_body([{"id": "3"}])),
        make_response(3, 2, None, make_response_body([{"id": "1"}], "lost")),
    ]
    records, sync_state = merge_pages(api_pages=remaining_pages)
    assert records == [("1", "3", 0), ("2", "1", 0), ("3", "2", 0)]
    assert sync_state == [("2026-05-01T11:56:00Z", 3)]


def test_rerun_preserves_soft_deletes_and_watermark_never_regresses(
    spark, tmp_path, merge_pages
):
    request_rows = [{"response_id": 1, "sent_at": "2026-05-01T17:30:58.5+05:30"}]
    _, sync_state = merge_pages(
        api_pages=[make_response(1, 1, None, make_response_body([{"id": "1"}]))],
        api_requests=request_rows,
    )
    assert sync_state == [("2026-05-01T12:00:58Z", 1)]
    apply_tombstones(
        Store(spark, tmp_path), make_df(spark, [("Deals", "1", 1)], DELETED_FEED)
    )
    assert merge_pages() == ([("1", "1", 1)], sync_state)
    backdated_page = make_response(
        2, 2, None, make_response_body([{"id": "2"}]), month=1
    )
    assert merge_pages(api_pages=[backdated_page]) == (
        [("1", "1", 1), ("2", "2", 0)],
        sync_state,
    )
