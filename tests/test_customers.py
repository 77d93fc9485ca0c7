"""Tests for recurring revenue, renewals, tiers and retention, using hand-checkable examples."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from dealmart.errors import InvalidRequestError
from dealmart.operators import accounts, subscriptions
from tests.tables import make_df, collect_sorted_rows


def make_won_subscriptions_df(spark, rows):
    schema = (
        "is_won int, pipeline string, account_id string, amount_inr double, "
        "subscription_start_date date, subscription_end_date date"
    )
    deals = [
        (
            1,
            "Platform",
            account_id,
            amount,
            date.fromisoformat(start),
            date.fromisoformat(end),
        )
        for account_id, amount, start, end in rows
    ]
    return make_df(spark, deals, schema)


def test_revenue_bridge_reports_all_five_movement_types(spark):
    deals_df = make_won_subscriptions_df(
        spark,
        [
            ("a", 1200, "2021-01-01", "2021-12-31"),
            ("a", 1200, "2022-01-01", "2022-12-31"),
            ("a", 100, "2021-06-15", "2021-08-26"),
            ("a", 600, "2025-03-31", "2026-03-30"),
            ("over by the month's end", 99, "2021-02-01", "2021-02-27"),
            ("backwards", 99, "2021-05-01", "2021-01-01"),
            (None, 99, "2021-01-01", "2021-12-31"),
        ],
    )
    assert collect_sorted_rows(subscriptions.revenue_bridge(deals_df)) == [
        ("2021-01", 0, 1200, 0, 0, 0, 0, 1200, 1),
        ("2021-06", 1200, 0, 0, 500, 0, 0, 1700, 1),
        ("2021-08", 1700, 0, 0, 0, -500, 0, 1200, 1),
        ("2023-01", 1200, 0, 0, 0, 0, -1200, 0, 0),
        ("2025-03", 0, 0, 600, 0, 0, 0, 600, 1),
        ("2026-03", 600, 0, 0, 0, 0, -600, 0, 0),
    ]


def test_renewal_must_start_within_grace_period(spark):
    next_starts = {1: "2024-12-20", 2: "2024-12-21", 4: "2025-01-10", 8: "2025-01-11"}
    rows = [(str(amount), amount, "2024-01-01", "2024-12-31") for amount in next_starts]
    rows += [
        (str(amount), None, start, "2025-03-31")
        for amount, start in next_starts.items()
    ]
    rows += [("cannot renew itself", 16, "2024-12-30", "2024-12-31")]
    deals_df = make_won_subscriptions_df(spark, rows)
    today = lit(date(2025, 4, 10))
    assert collect_sorted_rows(
        subscriptions.renewal_outcomes(deals_df, today, grace_days=10)
    ) == [("Platform", "FY2024-25", 2, 6.0, 3, 25.0, 4, None, 0.4)]
    with pytest.raises(InvalidRequestError):
        subscriptions.renewal_outcomes(deals_df, today, grace_days=-1)


def test_tier_includes_account_that_reaches_cumulative_share_threshold(
    spark, many_partitions
):
    revenues = [
        ("a", 40),
        ("a", 30),
        ("b", 15),
        ("d", 5),
        ("c", 5),
        ("e", 5),
        ("f", -3),
        (None, 9),
    ]
    schema = "account_id string, amount_inr double, is_won int"
    deals_df = make_df(spark, [(*row, 1) for row in revenues] + [("e", 99, 0)], schema)
    assert collect_sorted_rows(accounts.assign_revenue_tiers(deals_df)) == [
        ("a", 70, 0.70, "A"),
        ("b", 15, 0.85, "A"),
        ("c", 5, 0.90, "B"),
        ("d", 5, 0.95, "B"),
        ("e", 5, 1.00, "C"),
    ]


def test_cohort_is_fiscal_year_of_first_booking(spark):
    bookings = [
        ("a", 10, date(2021, 4, 1)),
        ("a", 10, date(2022, 3, 31)),
        ("b", 20, date(2021, 9, 1)),
        ("a", 60, date(2023, 4, 1)),
        ("c", None, date(2023, 4, 1)),
        ("c", 99, None),
    ]
    schema = "account_id string, amount_inr double, closing_date date, is_won int"
    deals_df = make_df(spark, [(*row, 1) for row in bookings], schema)
    assert collect_sorted_rows(accounts.cohort_retention(deals_df)) == [
        ("FY2021-22", 0, 2, 40.0, 1.0, 1.0),
        ("FY2021-22", 2, 1, 60.0, 0.5, 1.5),
        ("FY2023-24", 0, 1, None, 1.0, None),
    ]
