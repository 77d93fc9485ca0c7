"""Readers for the input tables and views in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmart.config import WON_STAGE
from dealmart.plans.views import record_view
from dealmart.sources.store import Store


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records table."""
    return Store(spark, data_dir).read_records()


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw users table."""
    return Store(spark, data_dir).users.read()


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily snapshots table."""
    return Store(spark, data_dir).snapshots.read()


def deals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the deals view."""
    return record_view(Store(spark, data_dir), "v_deals", *columns)


def read_won_deals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `is_won` and `columns` for won deals. A prefilter avoids parsing most other deals."""
    store = Store(spark, data_dir)
    candidates = record_view(
        store, "v_deals", "is_won", *columns, mentioning=[WON_STAGE]
    )
    return candidates.filter("is_won = 1")


def read_deals_for_line(
    spark: SparkSession, data_dir: str, line: str, *columns: str
) -> DataFrame:
    """Read `pipeline` and `columns` for one business line's deals, prefiltering before parsing."""
    store = Store(spark, data_dir)
    candidates = record_view(store, "v_deals", "pipeline", *columns, mentioning=[line])
    return candidates.filter(col("pipeline") == line)


def read_deal_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the stage history view."""
    return record_view(Store(spark, data_dir), "v_deal_history", *columns)


def read_leads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the leads view."""
    return record_view(Store(spark, data_dir), "v_leads", *columns)


def read_accounts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the accounts view."""
    return record_view(Store(spark, data_dir), "v_accounts", *columns)


def activities(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the activities view."""
    return record_view(Store(spark, data_dir), "v_activities", *columns)


def read_contacts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the contacts view."""
    return record_view(Store(spark, data_dir), "v_contacts", *columns)


def read_campaigns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns from the campaigns view."""
    return record_view(Store(spark, data_dir), "v_campaigns", *columns)
