"""Queries that serve the views by name, through ad hoc SQL and as exports."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from dealmart.common import frames
from dealmart.common.scratch import materialize, new_scratch_path
from dealmart.functions.money import stable_sum_sql
from dealmart.operators import payloads
from dealmart.plans import adhoc, export, refresh, views
from dealmart.sources.exports import ExportFolder
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store

# Examples of each SQL validation outcome: valid, rejected, and accepted but failing to execute.
EXAMPLE_STATEMENTS = (
    "select id from v_deals where is_open=1",
    "SELECT id FROM v_leads;",
    "with t as (select 1) select * from t",
    "select 'Drop'",
    "select 1; select 2",
    "delete from v_deals",
    "select no_such_column from v_deals",
    "select deal_id as is_deleted from v_pipeline_snapshot",
)

# Pre-aggregate deals before the joins to avoid skew from large accounts or owners.
OPEN_VALUE_BY_COUNTRY_AND_ROLE = f"""
    SELECT a.billing_country, u.role,
           sum(d.deals) AS open_deals,
           round({stable_sum_sql("d.value")}, 2) AS value_inr
    FROM (
        SELECT account_id, owner_id, count(*) AS deals, {stable_sum_sql("amount_inr")} AS value
        FROM v_deals
        WHERE is_open = 1
        GROUP BY account_id, owner_id
    ) d
    JOIN v_accounts a ON a.id = d.account_id
    LEFT JOIN v_users u ON u.id = d.owner_id
    GROUP BY a.billing_country, u.role
"""

# Spark pushes the rank limit down to each task before the shuffle.
LARGEST_DEALS_PER_REP_AND_YEAR = """
    SELECT *
    FROM (
        SELECT owner_name, fiscal_year,
               rank() OVER (PARTITION BY owner_name, fiscal_year ORDER BY amount_inr DESC) AS place,
               id AS deal_id, amount_inr
        FROM v_deals
        WHERE is_won = 1
          AND owner_name IS NOT NULL AND fiscal_year IS NOT NULL AND amount_inr IS NOT NULL
    )
    WHERE place <= 3
"""

# A union and one aggregation compute the intersection and both set differences in a single pass.
EMAILS_OF_LEADS_AND_CONTACTS = """
    SELECT translate(trim(address), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS email,
           CASE WHEN every(is_lead) THEN 'leads_only'
                WHEN any(is_lead) THEN 'both'
                ELSE 'contacts_only'
           END AS found_in
    FROM (
        SELECT email AS address, true AS is_lead FROM v_leads
        UNION ALL
        SELECT email AS address, false AS is_lead FROM v_contacts
    )
    WHERE trim(address) != ''
    GROUP BY email
"""

PAST_CUSTOMERS_WITHOUT_OPEN_DEAL = """
    SELECT id AS account_id, account_name, industry
    FROM v_accounts
    WHERE id IN (
        SELECT account_id
        FROM v_deals
        GROUP BY account_id
        HAVING any(is_won = 1) AND NOT any(is_open = 1)
    )
"""

ACCOUNTS_BUYING_IN_THREE_YEARS = f"""
    SELECT account_id,
           count(DISTINCT fiscal_year) AS fiscal_years,
           count(*) AS deals_won,
           round({stable_sum_sql("amount_inr")}, 2) AS revenue_inr
    FROM v_deals
    WHERE is_won = 1 AND closing_date IS NOT NULL AND account_id IS NOT NULL
    GROUP BY account_id
    HAVING fiscal_years >= 3
"""

_NOTES = payloads.subquery(
    "records WHERE module = 'Notes' AND is_deleted = 0",
    keep=["id"],
    deal_id=payloads.text("Parent_Id.id"),
    written_at=payloads.timestamp("Created_Time"),
    owner_id=payloads.text("Owner.id"),
)
_AUTHORS = payloads.subquery("users", keep=["id"], full_name=payloads.text("full_name"))

# Union deals, notes and snapshots into one aggregation to avoid skew from deals with many notes.
NOTES_PER_DEAL = f"""
    SELECT deal_id, is_deleted, notes,
           last_note.written_at AS last_note_at, author.full_name AS last_note_by, snapshot_days,
           (SELECT max(last_run_at) FROM sync_state WHERE module = 'Notes') AS notes_synced_at
    FROM (
        SELECT deal_id, max(flag) AS is_deleted, count(note) AS notes, max(note) AS last_note,
               count(day) AS snapshot_days
        FROM (
            SELECT id, is_deleted, NULL, NULL FROM records WHERE module = 'Deals'
            UNION ALL
            SELECT deal_id, NULL, struct(written_at, id, owner_id), NULL FROM {_NOTES}
            UNION ALL
            SELECT deal_id, NULL, NULL, true FROM pipeline_snapshots
        ) facts (deal_id, flag, note, day)
        GROUP BY deal_id
    )
    LEFT JOIN {_AUTHORS} author ON author.id = last_note.owner_id
    WHERE is_deleted IS NOT NULL
"""


def build_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all views in the session and return their row counts."""
    return views.build_views(Store.trial(spark, data_dir))


def view_rows(
    spark: SparkSession,
    data_dir: str,
    view: str = "v_leads",
    limit: int = views.DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return up to `limit` rows from a view."""
    return views.view_rows(Store(spark, data_dir), view, limit)


def adhoc_select(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = EXAMPLE_STATEMENTS
) -> DataFrame:
    """Report whether each statement is rejected, fails or succeeds, along with its row count."""
    results = adhoc.run_statements(Store(spark, data_dir), statements)
    schema = "statement_no int, outcome string, row_count bigint"
    return frames.create_literal_df(spark, map(asdict, results), schema)


def adhoc_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open deal value by account country and owner role."""
    return adhoc.run_select(Store(spark, data_dir), OPEN_VALUE_BY_COUNTRY_AND_ROLE)


def adhoc_window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's three largest won deals per fiscal year, including ties."""
    return adhoc.run_select(Store(spark, data_dir), LARGEST_DEALS_PER_REP_AND_YEAR)


def adhoc_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each email address appears in leads, contacts or both."""
    return adhoc.run_select(Store(spark, data_dir), EMAILS_OF_LEADS_AND_CONTACTS)


def adhoc_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with at least one won deal and no open deals."""
    return adhoc.run_select(Store(spark, data_dir), PAST_CUSTOMERS_WITHOUT_OPEN_DEAL)


def adhoc_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with won deals in at least three fiscal years."""
    return adhoc.run_select(Store(spark, data_dir), ACCOUNTS_BUYING_IN_THREE_YEARS)


def adhoc_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the base tables for notes and snapshot days per deal, including soft-deleted deals."""
    return adhoc.run_select(Store(spark, data_dir), NOTES_PER_DEAL)


def export_csv_all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every view as CSV and summarize the output files."""
    target = ExportFolder(spark, new_scratch_path(spark, "export"))
    return export.summarize_csv_export(
        target, export.export_csv(Store(spark, data_dir), target)
    )


def export_csv_one_view(
    spark: SparkSession, data_dir: str, view: str = "v_deals"
) -> DataFrame:
    """Export one view as CSV and read it back."""
    store = Store(spark, data_dir)
    target = ExportFolder(spark, new_scratch_path(spark, "export"))
    export.export_csv(store, target, [view])
    return target.read_csv([view], views.view(store, view).schema)


def export_json_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the static dashboard bundle and summarize the output files."""
    target = ExportFolder(spark, new_scratch_path(spark, "export"))
    return export.summarize_json_export(
        target, export.export_json_bundle(Store(spark, data_dir), target)
    )


def refresh_and_republish(
    spark: SparkSession, data_dir: str, as_of: str = "2026-04-13"
) -> DataFrame:
    """Summarize the data at each export path `before` and `after` a refresh republishes it."""
    store = Store.trial(spark, data_dir)
    csv, bundle = (
        ExportFolder(spark, new_scratch_path(spark, "export")) for _ in range(2)
    )

    def summarize(
        phase: str, csv_names: dict[str, str], bundle_names: dict[str, str]
    ) -> DataFrame:
        totals = frames.stack(
            export.csv_totals(csv, csv_names).selectExpr("'csv' AS format", "*"),
            export.json_totals(bundle, bundle_names).selectExpr(
                "'json' AS format", "*"
            ),
        )
        return totals.selectExpr(f"'{phase}' AS phase", "*")

    totals_before = materialize(
        summarize("before", *refresh.publish(store, csv, bundle))
    )
    published = refresh.refresh_and_publish(
        store, Feeds(spark, data_dir), csv, bundle, as_of
    )
    return totals_before.union(summarize("after", *published))
