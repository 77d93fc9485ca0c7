"""Test that every query expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dealmart.queries import catalog, crosscheck
from tests.tables import assert_same_rows, connect_duckdb

QUERIES = catalog.discover_queries()
SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}

# Queries on subscriptions, costs and repeated states, which the edge-case dataset barely covers.
BUSINESS_QUERIES = [
    "account_retention",
    "account_tiers",
    "audit_field_changes",
    "campaign_budgets",
    "deal_state_history",
    "marketing_cost_per_lead",
    "recurring_revenue_bridge",
    "renewal_outcomes",
    "typed_marketing_expense",
    "win_rates_by_segment",
]


def assert_equals_sql(spark, name, folder):
    actual_df = QUERIES[name](spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(crosscheck.statement(name))
        assert actual_df.columns == expected.columns
        assert [SQL_TYPES[dtype] for _, dtype in actual_df.dtypes] == list(
            map(str, expected.types)
        )
        assert_same_rows(actual_df.collect(), expected.fetchall())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, since each uses few cores."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    names = [case["name"] for case in cases if case.get("comparisons") == request.param]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_equals_sql, spark, name, folder) for name in names
        }


@pytest.mark.parametrize("name", BUSINESS_QUERIES)
def test_query_matches_reference_sql_on_business_dataset(spark, business_dir, name):
    assert_equals_sql(spark, name, business_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - crosscheck.names()))
def test_queries_without_reference_sql_handle_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {
        "adhoc_select": 8,
        "bookings_forecast": 12,
        "export_csv_all_views": 13,
        "refresh_and_republish": 50,
        "rep_activity_indicators": 4,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
