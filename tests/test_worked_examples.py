"""Test audit and analysis queries on a small synthetic dataset against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from dealmart.queries import catalog
from dealmart.sources.schemas import API_PAGES
from tests.tables import (
    assert_same_rows,
    change,
    create_data_folder,
    make_deal,
    make_deletion,
    make_sync_run,
    make_record,
)

WON, LOST = "Closed Won", "Closed Lost"
ANA = {"id": "u1", "name": "Ana"}
OTHER_ANA = {"id": "u2", "name": "Ana"}
# 23:30 UTC on March 31, half an hour before the fiscal year ends.
LATE_MARCH = "2025-04-01T05:00:00+05:30"
WATERMARK = "2026-01-02T05:30:00+05:30"


def make_lookup(record_id):
    return {"id": record_id}


def make_deal_history(history_id, deal_id, stage=None, modified_time=None, **fields):
    base_fields = {
        "Potential_Name": make_lookup(deal_id),
        "Stage": stage,
        "Modified_Time": modified_time,
    }
    return make_record("DealHistory", history_id, **base_fields, **fields)


def make_lead(lead_id, source, status, created_time, **fields):
    base_fields = {
        "Lead_Source": source,
        "Lead_Status": status,
        "Created_Time": created_time,
    }
    return make_record("Leads", lead_id, **base_fields, **fields)


def make_campaign(campaign_id, start_date, budget, cost):
    base_fields = {
        "Start_Date": start_date,
        "Budgeted_Cost": budget,
        "Actual_Cost": cost,
    }
    return make_record("Campaigns", campaign_id, Type="Ad", **base_fields)


def make_note(note_id, deal_id, created_time, **fields):
    return make_record(
        "Notes",
        note_id,
        Parent_Id=make_lookup(deal_id),
        Created_Time=created_time,
        **fields,
    )


def make_activity(activity_id, deal_id, logged_at, kind="Calls"):
    return {
        "activity_id": activity_id,
        "activity_type": kind,
        "deal_id": deal_id,
        "logged_at": logged_at,
    }


def make_response(response_id, page_token, status, body, timestamp=LATE_MARCH):
    values = (response_id, 1, "Deals", page_token, status, body, timestamp)
    return dict(zip(API_PAGES.names, values))


def make_snapshot(day, deal_id, stage, amount, probability, closing_day=None):
    return {
        "snapshot_date": f"2025-03-{day:02d}",
        "deal_id": deal_id,
        "stage": stage,
        "amount_inr": amount,
        "probability": probability,
        "closing_date": closing_day and date(2025, 3, closing_day),
    }


CONVERTED = {"Converted__s": True, "Converted_Deal": make_lookup("1")}
FIRST_DEAL = {
    "Currency": "USD",
    "Exchange_Rate": 0.5,
    "Financial_Year": "FY 2025-26",
    "Created_Time": LATE_MARCH,
    "Modified_Time": "2026-01-03",
    "Pipeline": "P",
    "Sales_Cycle_Duration": 10,
}
TABLES = {
    "crm_records": [
        make_deal(
            "1",
            WON,
            1e7,
            LATE_MARCH,
            Owner=ANA,
            Account_Name=make_lookup("a"),
            **FIRST_DEAL,
        ),
        make_deal(
            "2", WON, 3e7, "2025-04-01", Owner=OTHER_ANA, Financial_Year="FY 2025-26"
        ),
        make_deal("3", WON, 5, "2025-06-30", Owner={"name": "Ana"}, Exchange_Rate=0),
        make_deal(
            "4", WON, 7, "", Account_Name=make_lookup("gone"), Lost_Reason="Net 30"
        ),
        make_deal(
            "5",
            LOST,
            9,
            "1999-07-01",
            Account_Name=make_lookup("nowhere"),
            Lost_Reason="Net 30",
        ),
        make_deal("6", "Need Analysis", Lost_Reason=""),
        make_deal("7", "Needs Analysis"),
        make_record("Deals", "8", '{"Stage":"Clös'),
        make_deal("9", WON, 100, "2025-04-01", is_deleted=1),
        make_deal_history("h1", "1", "Trial", "2025-01-01"),
        make_deal_history("h10", "1", "Demo", "2025-01-02T12:00:00Z"),
        make_deal_history("h2", "1", "Trial", "2025-01-02T17:30:00+05:30"),
        make_deal_history("h3", "1", "Demo", "2025-01-05"),
        make_deal_history("h4", "2", WON, "soon"),
        make_deal_history("h5", "9"),
        make_deal_history("h6", "a"),
        make_deal_history("h7", None),
        make_deal_history("h8", "2", is_deleted=1),
        make_lead(
            "l1",
            "web",
            "New",
            LATE_MARCH,
            Converted_Date_Time="2025-04-04",
            **CONVERTED,
        ),
        make_lead(
            "l2",
            "web",
            "New",
            "2025-03-02",
            Converted_Date_Time="2025-03-01",
            **CONVERTED,
        ),
        make_lead("l3", "Web", "", "2025-03-03", Converted_Deal=make_lookup("2")),
        make_lead(
            "l4",
            "",
            None,
            "never",
            Converted__s="true",
            Converted_Deal=make_lookup("9"),
        ),
        make_record("Accounts", "a"),
        make_record("Accounts", "gone", "[]", is_deleted=1),
        make_record("Calls", "c1", Owner=ANA),
        make_record("Calls", "c2", Owner=OTHER_ANA),
        make_record("Tasks", "t1"),
        make_record("Events", "e1", is_deleted=1),
        make_campaign("m1", "2025-03-01", 100, 150),
        make_campaign("m2", "2025-03-31", 200, 90),
        make_campaign("m3", "2025-03-15", None, 30),
        make_campaign("m4", "2025-04-01", 50, None),
        make_record("Marketing_Expense", "x1", Spend=30, Spent_On="2025-03-09"),
        make_note("n9", "9", "2025-01-01", Owner=ANA),
        make_note("n10", "9", "2025-01-01T05:30:00+05:30", Owner=OTHER_ANA),
        make_note("n99", "9", "soon"),
        make_note("n1", "1", "2025-01-01", is_deleted=1),
        make_note("n2", "a", "2025-01-01"),
    ],
    "crm_users": [
        {"id": "u1", "payload": '{"full_name":"Ana R"}'},
        {"id": "u3", "payload": "null"},
    ],
    "deal_snapshots": [
        make_snapshot(1, "1", "Trial", 100.0, 50.0, 2),
        make_snapshot(1, "5", "Trial", 40.0, 50.0),
        make_snapshot(1, "9", None, None, None, 9),
        make_snapshot(2, "1", "Demo", 130.0, 80.0, 4),
        make_snapshot(2, "9", None, 10.0, None, 8),
        make_snapshot(5, "1", "Demo", 130.0, 80.0, 4),
        make_snapshot(5, "6", "Trial", 20.0, 10.0, 5),
    ],
    "sync_state": [
        {
            "module": "Deals",
            "watermark": WATERMARK,
            "last_run_at": "then",
            "records_seen": 4,
        },
        {"module": "Notes", "watermark": "soon", "last_run_at": "lately"},
    ],
    "sync_runs": [
        make_sync_run("Deals", 1, finished=False),
        make_sync_run("Deals", 2),
        make_sync_run("Deals", 3),
    ]
    + [
        make_sync_run("Notes", 1),
        make_sync_run("Leads", 1, finished=False),
        make_sync_run("deals", 1),
    ],
    "change_feed": [
        change("Deals", "1", 1, Stage="Trial", Modified_Time="2026-01-02"),
        *[change("Deals", "1", 2, Stage="Trial", Modified_Time="2026-01-01T23:59:59Z")]
        * 2,
        change("Deals", "6", 2, pos=2, Stage="Need Analysis", Modified_Time="soon"),
        change("Deals", None, 2, pos=3),
        change("Notes", "new", 1, Modified_Time="", Change_Log_Time__s="2001-01-01"),
    ],
    "deleted_feed": [make_deletion("Deals", "1", 3)],
    "api_pages": [
        make_response(1, None, 429, None),
        make_response(2, None, 200, "{}", "2025-04-02"),
        make_response(3, "t", 500, None),
        make_response(4, "t", 200, "{"),
        make_response(5, "u", 304, None, "2025-04-02"),
    ],
    "activity_log": [
        *(
            make_activity(activity_id, "1", "2025-03-30")
            for activity_id in (1, 2, 3, 3)
        ),
        make_activity(4, "1", "2025-03-31"),
        make_activity(5, "2", LATE_MARCH),
        make_activity(6, "5", "1999-01-01"),
        make_activity(7, "5", "soon"),
        make_activity(8, "3", "2025-01-01", kind="calls"),
        make_activity(9, "9", "2025-01-01"),
    ],
    "field_catalog": [
        {
            "module": "Deals",
            "api_name": "Closing_Date",
            "field_no": 1,
            "data_type": "date",
        },
        {"module": "Deals", "api_name": "Stage", "field_no": 2, "data_type": "text"},
        {
            "module": "Leads",
            "api_name": "Converted__s",
            "field_no": 1,
            "data_type": "flag",
        },
        {"module": "Events", "api_name": "Owner", "field_no": 1, "data_type": "lookup"},
    ],
}
RUN_STARTS = {
    run_id: make_sync_run("Deals", run_id)["started_at"] for run_id in (1, 2, 3)
}

# Maps each query name, optionally followed by SQL pipe operators, to its expected rows.
EXPECTED = {
    "audit_null_closing_by_stage": [(WON, 1), ("Needs Analysis", 2), (None, 1)],
    "audit_bookings_reconciliation": [
        ("all_won", 4, 50_000_007.0),
        ("won_undated", 1, 7.0),
        ("won_in_bookings", 3, 5e7),
    ],
    "audit_currency_mix": [
        ("USD", 1, 0, 1, 1e7, 2e7, 1e7),
        (None, 7, 1, 3, 30_000_012.0, 30_000_007.0, 0.0),
    ],
    "audit_fiscal_disagreement": [
        ("FY2024-25", "FY2025-26", 1, False),
        ("FY2025-26", "FY2025-26", 1, True),
        ("FY2025-26", None, 1, None),
        ("FY1999-00", None, 1, None),
        (None, None, 4, None),
    ],
    "audit_created_dates": [(date(2025, 3, 31), 1, 0.125), (None, 7, 0.875)],
    "audit_lost_reason_values": [("Net 30", 2, 1), ("", 1, 0), (None, 5, 0)],
    "audit_stage_mapping": [
        (WON, WON, 100, 4),
        (LOST, LOST, 110, 1),
        ("Need Analysis", "Needs Analysis", 20, 1),
        ("Needs Analysis", "Needs Analysis", 999, 1),
        (None, None, 999, 1),
    ],
    "audit_closing_date_range": [(date(1999, 7, 1), date(2025, 6, 30), 4, 1, 3)],
    "audit_history_depth": [(4, 1), (1, 1), (0, 6)],
    "audit_owner_name_collisions": [("Ana", 2, 3)],
    "audit_lead_status": [("New", 2, 0.5), ("", 1, 0.25), (None, 1, 0.25)],
    "audit_top_lead_sources": [(1, "web", 2), (2, "", 1), (3, "Web", 1)],
    "audit_activity_logging": [("Calls", 2, 1), ("Tasks", 1, 0)],
    "audit_malformed_payloads": [
        ("records", "Deals", "8", 0, 14),
        ("records", "Accounts", "gone", 1, 2),
        ("users", None, "u3", None, 4),
    ],
    "audit_orphan_history": [
        ("h5", "9", "deleted"),
        ("h6", "a", "absent"),
        ("h7", None, "no_reference"),
    ],
    "audit_broken_links": [
        ("Deals.Owner", 8, 6, 1, 0, 1),
        ("Leads.Owner", 4, 4, 0, 0, 0),
        ("Accounts.Owner", 1, 1, 0, 0, 0),
        ("Deals.Account_Name", 8, 5, 1, 1, 1),
        ("Contacts.Account_Name", 0, 0, 0, 0, 0),
        ("Leads.Converted_Account", 4, 4, 0, 0, 0),
        ("DealHistory.Potential_Name", 8, 1, 5, 1, 1),
        ("Leads.Converted_Deal", 4, 0, 3, 1, 0),
        ("Leads.Converted_Contact", 4, 4, 0, 0, 0),
    ],
    "audit_field_types": [
        ("Deals", "Closing_Date", "date", 5, 1),
        ("Leads", "Converted__s", "flag", 3, 0),
        ("Events", "Owner", "lookup", 0, 0),
    ],
    "audit_stale_overwrites": [
        ("Deals", "1", datetime(2026, 1, 1, 23, 59, 59), datetime(2026, 1, 3), 3)
    ],
    "audit_snapshot_gaps": [(date(2025, 3, 3), date(2025, 3, 4), 2)],
    "audit_unusable_feed_rows": [("change_feed", "Deals", "no_id", 1, 2, 2)],
    "audit_pull_health": [
        ("Deals", date(2025, 3, 31), 2, 2, 1, 1, 1, 1),
        ("Deals", date(2025, 4, 2), 1, 0, 0, 0, 0, 0),
    ],
    "audit_field_changes |> WHERE field IN ('Stage', 'Amount', 'Modified_Time', 'Lost_Reason')": [
        ("Deals", "Stage", 0, 1, 0),
        ("Deals", "Amount", 0, 0, 1),
        ("Deals", "Modified_Time", 1, 1, 0),
        ("Deals", "Lost_Reason", 0, 0, 1),
    ],
    "snapshot_movement": [
        ("2025-03-02", "2025-03-01", 0, 1, 2, 1, 1, 0.0, 40.0, 40.0),
        ("2025-03-05", "2025-03-02", 1, 1, 1, 0, 0, 20.0, 10.0, 0.0),
    ],
    "snapshot_outcomes": [
        ("2025-03-01", None, 3, 70.0, 1, 1, 0, 1, 2e7),
        ("2025-03-02", None, 2, 104.0, 1, 0, 0, 1, 2e7),
        ("2025-03-05", None, 2, 106.0, 1, 0, 1, 0, 2e7),
    ],
    # h10 and h2 share a timestamp and sort as strings; transitions to Demo take 1.5 and 2.5 days.
    "stage_transitions": [
        ("P", "Trial", "Demo", 2, 1, 2.0),
        ("P", "Demo", "Trial", 1, 1, 0.0),
    ],
    "delta_since_watermark": [
        (1, "Deals", 1, 1, "1", datetime(2026, 1, 2), "delta"),
        (2, "Deals", 1, 2, "6", None, "delta"),
        (1, "Notes", 1, 1, "new", datetime(2001, 1, 1), "full"),
    ],
    "extract_pull_modes": [
        (1, "Deals", "delta", WATERMARK, 1, WATERMARK),
        (2, "Deals", "delta", WATERMARK, 2, RUN_STARTS[2]),
        (3, "Deals", "delta", RUN_STARTS[2], 0, RUN_STARTS[3]),
        (1, "Notes", "full", None, 1, RUN_STARTS[1]),
        (1, "Leads", "full", None, 0, None),
    ],
    "adhoc_stored_tables |> WHERE deal_id IN ('1', '8', '9', 'a')": [
        ("1", 0, 0, None, None, 3, "lately"),
        ("8", 0, 0, None, None, 0, "lately"),
        ("9", 1, 3, datetime(2025, 1, 1), "Ana R", 2, "lately"),
    ],
    "dashboard_meta |> WHERE name NOT RLIKE '^v_[acdlmu]' AND section != 'setting'": [
        ("row_count", "v_bookings_monthly", 3, None),
        ("row_count", "v_bookings_fiscal", 2, None),
        ("row_count", "v_open_pipeline", 2, None),
        ("row_count", "v_pipeline_snapshot", 7, None),
        ("last_sync", "Deals", 4, "then"),
        ("last_sync", "Notes", None, "lately"),
        ("snapshots", "days", 3, None),
        ("snapshots", "first_day", None, "2025-03-01"),
        ("snapshots", "last_day", None, "2025-03-05"),
        ("caveat", "usd_deals", 1, None),
        ("caveat", "undated_deals", 4, None),
        ("caveat", "undated_won_deals", 1, None),
    ],
    "bookings_trend": [("FY2024-25", 1, 2.0, None), ("FY2025-26", 2, 3.0, 50.0)],
    "fiscal_pacing": [
        ("FY2024-25", "2025-03", 12, 2e7, 1, 2e7),
        ("FY2025-26", "2025-04", 1, 3e7, 1, 3e7),
        ("FY2025-26", "2025-06", 3, None, 2, 3e7),
    ],
    "lead_conversion": [
        ("web", 2, 2, 1.0, 1, 2e7),
        ("Web", 1, 0, 0.0, 0, None),
        ("", 1, 1, 1.0, 0, None),
    ],
    "lead_cohorts": [("2025-03", 3, 2, 1.5), (None, 1, 1, None)],
    "open_deal_ageing": [
        ("1", date(2025, 3, 5), "Demo", 3, True, 1, 2, True),
        ("6", date(2025, 3, 5), "Trial", 0, False, 0, 0, False),
    ],
    "probability_calibration": [
        (50.0, 2, 2, 1, 50.0, 0.0),
        (10.0, 1, 0, 0, None, None),
    ],
    # Published confidence intervals: 20.65% to 100% for 1 of 1, and 30.06% to 95.44% for 3 of 4.
    "win_rates_by_segment |> WHERE dimension = 'pipeline'"
    " |> SET win_rate_low = round(win_rate_low, 4), win_rate_high = round(win_rate_high, 4)": [
        ("pipeline", "P", 1, 1, 10.0, 1.0, 0.2065, 1.0),
        ("pipeline", None, 4, 3, None, 0.75, 0.3006, 0.9544),
    ],
    "win_rates_by_activity |> DROP win_rate_low, win_rate_high": [
        ("Calls", 0, 1, 1, 1.0),
        ("Calls", 1, 2, 1, 0.5),
        ("Calls", 2, 1, 1, 1.0),
        ("Tasks", 0, 4, 3, 0.75),
        ("Events", 0, 4, 3, 0.75),
    ],
    "deal_state_history |> WHERE deal_id IN ('1', '6', '9')"
    " |> SELECT deal_id, from_run_id, until_run_id, stage": [
        ("1", None, 1, WON),
        ("1", 1, 3, "Trial"),
        ("6", None, None, "Needs Analysis"),
    ],
    "campaign_budgets": [
        ("FY2024-25", "Ad", 3, 300.0, 270.0, 1, 50.0, 0.8),
        ("FY2025-26", "Ad", 1, 50.0, None, 0, None, None),
    ],
    "marketing_cost_per_lead": [
        ("2025-03", 270.0, 30.0, 3, 2, 100.0, 150.0),
        ("2025-04", 0.0, 0.0, 0, 0, None, None),
        (None, 0.0, 0.0, 1, 1, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = create_data_folder(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(case):
        query_name, _, pipe_sql = case.partition(" ")
        result_df = catalog.run(spark, data_dir, query_name)
        return spark.sql(f"FROM {{rows}} {pipe_sql}", rows=result_df).collect()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, case) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(" ")[0])
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])
