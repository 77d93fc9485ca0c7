"""Tests for serving views by name and through validated SQL. Malicious statements are synthetic."""

import sqlite3
from contextlib import closing

import pytest

from dealmart import Store
from dealmart.errors import InvalidRequestError, RefusedStatementError
from dealmart.plans import adhoc, views
from dealmart.queries import serving
from tests.tables import collect_sorted_rows


@pytest.mark.parametrize(
    "statement",
    [
        "select 1",
        " \n SeLeCt\tid from v_deals;;",
        "select is_deleted, extracted_at as updated from records",
        "select * from (with t as (select 1), u as (select * from t) select * from u)",
        "select stage from v_deals join v_leads using (id)",
        "select d.`id` from v_deals d where deal_name in ('reflect(', 'identifier(', 'using ')",
        "select id from v_accounts where industry = 'Housing' or industry like '%warehousing%'",
        "select '{a}', 'x.`/y`' /* a.`/b` */ from users, range(2) -- done",
    ],
)
def test_accepts_valid_select_statements(spark, empty_dir, statement):
    adhoc.run_select(Store(spark, empty_dir), statement).collect()


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "select*from v_deals",
        "with t as (select 1) select * from t",
        "-- note\nselect 1",
        "select 1; select 2",
        "select 1; ",
        "select 'Drop'",
        "select replace(stage, 'a', 'b') from v_deals",
    ],
)
def test_text_validation_rejects_statements_without_calling_spark(statement):
    with pytest.raises(RefusedStatementError):
        adhoc.run_select(None, statement)


@pytest.mark.parametrize(
    "statement",
    [
        "select reflect('java.lang.System', 'gc')",
        "select `Java_Method` /* hidden */ ('java.lang.System', 'gc')",
        "select case when true then try_reflect('java.lang.System', 'gc') end",
        "select identifier('ref' || 'lect')('java.lang.System', 'gc')",
        "select transform(id) using 'cat' from v_deals",
        "select transform(id) using -- hidden\n r'cat' from v_deals",
        "select * from text.`/no/such/file`",
        "select * from text.`outside.txt`",
        "select * from text.`a``/../outside.txt`",
        "select * from text.outside",
        "select * from identifier('text.outside')",
        "select * from identifier('text.' || 'outside')",
        "select (select max(value) from text.outside)",
        "select 1 from users where id in (select * from csv.outside)",
        "select 1 from users, lateral (select * from json.outside)",
        "select * from (with t as (select * from text.outside) select 1)",
        "select rank() over w from users window w as (order by (select 1 from text.outside))",
        "select * from explode(table(text.outside))",
    ],
)
def test_rejects_sandbox_escapes_before_file_lookup(spark, empty_dir, statement):
    with pytest.raises(RefusedStatementError):
        adhoc.run_select(Store(spark, empty_dir), statement)


def test_statement_is_isolated_from_caller_session(spark, empty_dir):
    store = Store(spark, empty_dir)
    for name in ("private", "v_deals"):
        spark.range(7).createOrReplaceTempView(name)
    with pytest.raises(InvalidRequestError, match="private"):
        adhoc.run_select(
            store, "select * from private, (with private as (select 1) table private)"
        )
    statement = "select '${env:HOME}', count(*) from v_deals"
    assert collect_sorted_rows(adhoc.run_select(store, statement)) == [
        ("${env:HOME}", 0)
    ]
    assert spark.table("v_deals").count() == 7


def test_select_star_returns_full_stored_tables(spark, awkward_dir):
    store = Store(spark, awkward_dir)
    for name, table in zip(adhoc.STORED_TABLES, store.tables.values(), strict=True):
        assert collect_sorted_rows(
            adhoc.run_select(store, f"select * from {name}")
        ) == collect_sorted_rows(table.read())


@pytest.mark.parametrize(
    "statement",
    [
        "select * from v_accounts",
        "select a.* except (id) from v_accounts a",
        "select count(distinct struct(*)), max(hash(*)) from v_accounts",
        "select id from v_accounts where hash(*) % 2 = 0",
        "select count(*) from v_accounts natural join (select * from v_accounts)",
        "select b from v_accounts t (a, b, c, d, e, f, g, h, i, j, k, l)",
        "select industry from v_accounts order by website",
        "select count(*) from (table v_accounts except select * from v_accounts)",
    ],
)
def test_implicitly_referenced_columns_are_parsed(spark, awkward_dir, statement):
    store = Store(spark, awkward_dir)
    views.register(store, ["v_accounts"])
    assert collect_sorted_rows(
        adhoc.run_select(store, statement)
    ) == collect_sorted_rows(spark.sql(statement))


def test_reports_outcome_per_statement(spark, awkward_dir):
    store = Store(spark, awkward_dir)
    assert collect_sorted_rows(serving.adhoc_select(spark, awkward_dir)) == [
        (1, "ok", views.view(store, "v_deals").filter("is_open = 1").count()),
        (2, "ok", views.view(store, "v_leads").count()),
        *[(number, "refused", None) for number in (3, 4, 5, 6)],
        (7, "error", None),
        (8, "ok", store.snapshots.read().count()),
    ]


def test_reports_parse_analysis_and_runtime_errors(spark, awkward_dir):
    statements = [
        "select ((",
        "select nothing from v_users",
        "select 1 div (stage_order - stage_order) from v_deals",
        "select id, id, map(1, 2) from V_USERS",
    ]
    results = adhoc.run_statements(Store(spark, awkward_dir), statements)
    assert [result.outcome for result in results] == ["error", "error", "error", "ok"]
    assert "nothing" in results[1].reason and "DIVIDE_BY_ZERO" in results[2].reason


def test_aggregate_views_can_be_queried(spark, awkward_dir):
    store = Store(spark, awkward_dir)
    statement = (
        "select (select sum(deals_won) from v_bookings_monthly) - sum(deals_won), count(*) > 1 "
        "from v_bookings_fiscal"
    )
    assert collect_sorted_rows(adhoc.run_select(store, statement)) == [(0, True)]


def test_view_rows_returns_distinct_rows_from_view(spark, awkward_dir):
    all_rows = collect_sorted_rows(views.view(Store(spark, awkward_dir), "v_leads"))
    limited_rows = collect_sorted_rows(serving.view_rows(spark, awkward_dir, limit=7))
    assert len(set(limited_rows)) == 7 and set(limited_rows) < set(all_rows)
    assert collect_sorted_rows(serving.view_rows(spark, awkward_dir)) == all_rows


def test_view_rows_validates_arguments_and_caps_limit(spark, awkward_dir, capsys):
    with pytest.raises(InvalidRequestError, match="negative"):
        serving.view_rows(spark, awkward_dir, limit=-1)
    with pytest.raises(InvalidRequestError, match="v_notes.*v_users"):
        serving.view_rows(spark, awkward_dir, view="v_notes")
    serving.view_rows(spark, awkward_dir, limit=10**12).explain()
    assert "Limit 100000" in capsys.readouterr().out


@pytest.mark.parametrize(
    "expression",
    [
        "strftime('%Y-%m', '2025-04-01T02:00:00+05:30')",
        "strftime('day %j, weekday %w, %d at %H:%M:%S', '2024-03-03 04:05:06')",
        "strftime('%Q', '2025-04-01')",
        "strftime('%Y', NULL)",
        "strftime('%Y-%m', '15/04/2025'), datetime(''), julianday('soon')",
        "datetime('2025-04-01T02:00:00+05:30')",
        "julianday('2025-04-01 12:00:00') - julianday('2024-02-28')",
        """json_extract('{"Owner": {"name": "Ana"}}', '$.Owner.name')""",
    ],
)
def test_compatibility_functions_match_sqlite(spark, empty_dir, configure, expression):
    configure({"spark.sql.session.timeZone": "UTC"})
    statement = f"select {expression}"
    with closing(sqlite3.connect(":memory:")) as connection:
        expected = connection.execute(statement).fetchall()
    assert (
        collect_sorted_rows(adhoc.run_select(Store(spark, empty_dir), statement))
        == expected
    )


def test_sqlite_functions_work_on_views(spark, awkward_dir):
    store = Store(spark, awkward_dir)
    statement = (
        "select {} as month, count(*) from v_deals group by month order by month"
    )
    actual, expected = (
        adhoc.run_select(store, statement.format(month_expr)).collect()
        for month_expr in ("strftime('%Y-%m', closing_date)", "closing_month")
    )
    assert actual == expected
