"""Queries that return each typed view in full."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.plans.views import view
from dealmart.sources.store import Store


def typed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted deals with normalized stages, outcome flags, INR value and fiscal year."""
    return view(Store(spark, data_dir), "v_deals")


def typed_deal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal stage history, with each stage's duration, who changed it and when."""
    return view(Store(spark, data_dir), "v_deal_history")


def typed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted leads with creation time and conversion details."""
    return view(Store(spark, data_dir), "v_leads")


def typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted accounts with industry, location and owner."""
    return view(Store(spark, data_dir), "v_accounts")


def typed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted contacts with their associated accounts."""
    return view(Store(spark, data_dir), "v_contacts")


def typed_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted tasks, calls and events in a common schema."""
    return view(Store(spark, data_dir), "v_activities")


def typed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted campaigns with costs and dates."""
    return view(Store(spark, data_dir), "v_campaigns")


def typed_marketing_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted marketing expenses with their raw payloads."""
    return view(Store(spark, data_dir), "v_marketing_expense")


def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with role and profile."""
    return view(Store(spark, data_dir), "v_users")


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open deals for every snapshot date."""
    return view(Store(spark, data_dir), "v_pipeline_snapshot")
