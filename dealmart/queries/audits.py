"""Data quality audits. Review these before reporting totals."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.operators import (
    deal_audits,
    history,
    inventory,
    leads,
    links,
    pages,
    people,
    reps,
    snapshots,
    sync,
    versions,
)
from dealmart.plans.delivery import Delivery
from dealmart.queries import inputs
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store


def module_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live and soft-deleted record counts and data freshness per module."""
    return inventory.module_counts(inputs.records(spark, data_dir))


def field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each module's payload fields and fill rates against the declared catalog."""
    catalog = Feeds(spark, data_dir).catalog
    return inventory.field_inventory(inputs.records(spark, data_dir), catalog)


def field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each text field."""
    catalog = Feeds(spark, data_dir).catalog
    return inventory.field_cardinality(inputs.records(spark, data_dir), catalog)


def audit_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that cannot be parsed as their field's declared type."""
    return inventory.field_types(
        inputs.records(spark, data_dir), Feeds(spark, data_dir).catalog
    )


def audit_malformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored payloads that the views cannot parse."""
    users = inputs.users(spark, data_dir)
    return inventory.malformed_payloads(inputs.records(spark, data_dir), users)


def audit_null_closing_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals with a null closing date per stage."""
    return deal_audits.undated_by_stage(
        inputs.deals(spark, data_dir, "stage", "closing_date")
    )


def audit_bookings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bookings with the total of all won deals to explain any shortfall."""
    deals = inputs.read_won_deals(spark, data_dir, "closing_date", "amount_inr")
    return deal_audits.bookings_reconciliation(deals)


def audit_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare original amounts with INR amounts per currency."""
    deals = inputs.deals(
        spark, data_dir, "currency", "is_won", "amount_original", "amount_inr"
    )
    return deal_audits.currency_mix(deals)


def audit_fiscal_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the derived fiscal year with the manually entered one."""
    deals = inputs.deals(spark, data_dir, "fiscal_year", "fiscal_year_field")
    return deal_audits.fiscal_year_mismatches(deals)


def audit_created_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per creation date to detect bulk migrations."""
    return deal_audits.count_by_created_date(inputs.records(spark, data_dir))


def audit_lost_reason_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values entered in the loss reason field."""
    deals = inputs.deals(spark, data_dir, "lost_reason_misused", "is_lost")
    return deal_audits.lost_reason_values(deals)


def audit_stage_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw stage in use with its normalized name and order."""
    deals = inputs.deals(spark, data_dir, "stage_raw", "stage", "stage_order")
    return deal_audits.stage_mapping(deals)


def audit_closing_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the closing date range and the deals with no closing date."""
    return deal_audits.closing_date_range(inputs.records(spark, data_dir))


def audit_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals by their number of history rows."""
    history_df = inputs.read_deal_history(spark, data_dir, "deal_id")
    return history.count_deals_by_history_length(
        inputs.deals(spark, data_dir, "id"), history_df
    )


def audit_owner_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rep names shared by more than one user."""
    return reps.name_collisions(inputs.deals(spark, data_dir, "owner_name", "owner_id"))


def audit_lead_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of leads by status."""
    return leads.status_distribution(inputs.read_leads(spark, data_dir, "lead_status"))


def audit_top_lead_sources(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the `n` most frequent lead sources."""
    return leads.top_sources(inputs.read_leads(spark, data_dir, "lead_source"), n)


def audit_activity_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged activities and the reps who log them."""
    return reps.activity_logging(
        inputs.activities(spark, data_dir, "activity_type", "owner_name")
    )


def audit_orphan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history rows with no matching live deal."""
    history_df = inputs.read_deal_history(spark, data_dir, "id", "deal_id")
    return links.orphan_history(history_df, inputs.records(spark, data_dir))


def audit_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting unmatched rows per view join and reason."""
    return links.audit_referential_integrity(
        inputs.records(spark, data_dir), inputs.users(spark, data_dir)
    )


def audit_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that an extract would overwrite with an older version."""
    changes = Feeds(spark, data_dir).changes
    return versions.find_stale_overwrites(inputs.records(spark, data_dir), changes)


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields of stored records that an extract would populate, update or clear."""
    changes = Delivery.of(changes=Feeds(spark, data_dir).changes).changes
    return versions.field_changes(
        changes.named_in(Store(spark, data_dir).records), changes.rows
    )


def audit_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate leads and contacts, each with its surviving record."""
    contacts = inputs.read_contacts(spark, data_dir, *people.CONTACT_COLUMNS)
    return people.find_duplicates(
        inputs.read_leads(spark, data_dir, *people.LEAD_COLUMNS), contacts
    )


def audit_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source API retries, rate limits, errors and truncated responses per module and day."""
    return pages.api_health_metrics(Feeds(spark, data_dir).responses)


def audit_unusable_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed rows that an extract skips, by module and reason."""
    feeds = Feeds(spark, data_dir)
    return sync.unusable_rows(feeds.changes, feeds.deletions)


def audit_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with no snapshot."""
    return snapshots.find_date_gaps(inputs.snapshots(spark, data_dir))
