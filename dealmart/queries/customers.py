"""Customer segmentation, revenue and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.operators import accounts, inventory, subscriptions
from dealmart.queries import inputs


def industry_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won revenue by customer industry."""
    deals = inputs.read_won_deals(spark, data_dir, *accounts.DEAL_COLUMNS)
    return accounts.industry_mix(
        deals, inputs.read_accounts(spark, data_dir, "id", "industry")
    )


def top_accounts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top `n` accounts by won revenue."""
    deals = inputs.read_won_deals(spark, data_dir, *accounts.DEAL_COLUMNS)
    return accounts.top_accounts(
        deals, inputs.read_accounts(spark, data_dir, "id", "account_name"), n
    )


def account_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paying account to tier A, B or C to show revenue concentration."""
    return accounts.assign_revenue_tiers(
        inputs.read_won_deals(spark, data_dir, *accounts.DEAL_COLUMNS)
    )


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and repeat revenue for each yearly acquisition cohort."""
    deals = inputs.read_won_deals(
        spark, data_dir, "closing_date", *accounts.DEAL_COLUMNS
    )
    return accounts.cohort_retention(deals)


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual recurring revenue by month: new, returned, expanded, contracted, churned."""
    deals = inputs.read_won_deals(spark, data_dir, *subscriptions.DEAL_COLUMNS)
    return subscriptions.revenue_bridge(deals)


def renewal_outcomes(
    spark: SparkSession, data_dir: str, grace_days: int = 60
) -> DataFrame:
    """Return renewal outcomes (renewed, lapsed or pending) per business line and fiscal year."""
    deals = inputs.read_won_deals(spark, data_dir, *subscriptions.DEAL_COLUMNS)
    as_of_date = inventory.last_ingestion_date(inputs.records(spark, data_dir))
    return subscriptions.renewal_outcomes(deals, as_of_date, grace_days)
