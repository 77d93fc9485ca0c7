"""Reporting queries for sales dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.operators import bookings, funnel, reps, snapshots
from dealmart.plans import dashboard
from dealmart.queries import inputs
from dealmart.sources.store import Store


def bookings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings by closing month and business line."""
    return bookings.by_month_and_line(
        inputs.read_won_deals(spark, data_dir, *bookings.DEAL_COLUMNS)
    )


def bookings_fiscal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings and average deal size per fiscal year."""
    return bookings.by_fiscal_year(
        inputs.read_won_deals(spark, data_dir, *bookings.DEAL_COLUMNS)
    )


def bookings_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly bookings across all business lines."""
    return bookings.monthly_series(
        inputs.read_won_deals(spark, data_dir, *bookings.DEAL_COLUMNS)
    )


def bookings_monthly_one_line(
    spark: SparkSession, data_dir: str, business_line: str = "Platform"
) -> DataFrame:
    """Return monthly bookings for one business line."""
    deals = inputs.read_deals_for_line(
        spark, data_dir, business_line, *bookings.DEAL_COLUMNS
    )
    return bookings.by_month_and_line(deals).orderBy("closing_month")


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings by month of year, with each month's share of the total."""
    return bookings.seasonality(
        inputs.read_won_deals(spark, data_dir, *bookings.DEAL_COLUMNS)
    )


def open_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open deals by business line and stage, with unweighted and weighted value."""
    return funnel.by_line_and_stage(inputs.deals(spark, data_dir, *funnel.DEAL_COLUMNS))


def open_funnel_one_line(
    spark: SparkSession, data_dir: str, business_line: str = "Platform"
) -> DataFrame:
    """Aggregate one business line's open deals by stage, with values in crore."""
    deals = inputs.read_deals_for_line(
        spark, data_dir, business_line, *funnel.DEAL_COLUMNS
    )
    return funnel.open_funnel_in_crore(deals)


def business_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall, won and open deal totals per business line."""
    return funnel.line_totals(inputs.deals(spark, data_dir, *funnel.DEAL_COLUMNS))


def rep_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time won and open deal totals per rep."""
    return reps.totals(inputs.deals(spark, data_dir, *reps.DEAL_COLUMNS))


def rep_totals_one_year(
    spark: SparkSession, data_dir: str, fiscal_year: str = "FY2025-26"
) -> DataFrame:
    """Return won and open deal totals per rep for one fiscal year."""
    return reps.totals_for_year(
        inputs.deals(spark, data_dir, *reps.DEAL_COLUMNS), fiscal_year
    )


def rep_bookings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate won deals and revenue by rep and fiscal year."""
    return reps.bookings_by_year(inputs.deals(spark, data_dir, *reps.DEAL_COLUMNS))


def open_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of open deals per snapshot date."""
    return snapshots.daily_totals(inputs.snapshots(spark, data_dir))


def snapshot_report(
    spark: SparkSession, data_dir: str, as_of: str = "2026-04-06"
) -> DataFrame:
    """Summarize the `as_of` snapshot in crore, with the number of stored snapshot dates."""
    return snapshots.report(inputs.snapshots(spark, data_dir), as_of)


def dashboard_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for dashboard captions: conventions, view sizes, freshness and caveats."""
    return dashboard.build_metadata(Store(spark, data_dir))
