"""Lead conversion and marketing spend queries."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.operators import leads, marketing
from dealmart.queries import inputs


def lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads, conversions and won revenue per lead source."""
    leads_df = inputs.read_leads(
        spark, data_dir, "lead_source", "is_converted", "converted_deal_id"
    )
    return leads.conversion(
        leads_df, inputs.read_won_deals(spark, data_dir, "id", "amount_inr")
    )


def lead_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead counts, conversions and time to conversion for each monthly cohort."""
    columns = ("created_month", "created_time", "is_converted", "converted_date")
    return leads.cohorts(inputs.read_leads(spark, data_dir, *columns))


def campaign_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and budgeted campaign costs per fiscal year and campaign type."""
    columns = ("campaign_type", "start_date", "budgeted_cost", "actual_cost")
    return marketing.campaign_budgets(inputs.read_campaigns(spark, data_dir, *columns))


def marketing_cost_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly marketing spend per new lead and per conversion."""
    return marketing.cost_per_lead(
        inputs.read_campaigns(spark, data_dir, "start_date", "actual_cost"),
        marketing.EXPENSES.read(inputs.records(spark, data_dir)),
        inputs.read_leads(spark, data_dir, "created_month", "is_converted"),
    )
