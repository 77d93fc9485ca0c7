"""Bookings: won deals, attributed to their closing date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from dealmart.functions import calendar, money

# Columns required from the deals view.
DEAL_COLUMNS = (
    "is_won",
    "closing_date",
    "closing_month",
    "fiscal_year",
    "pipeline",
    "amount_inr",
)

# Won deals without a closing date cannot be assigned to a period, so bookings exclude them.
IS_BOOKED = "is_won = 1 AND closing_date IS NOT NULL"


def won_measures() -> list[Column]:
    """Return deal count and revenue aggregates. The count includes deals with a null amount."""
    return [
        expr("count(*) AS deals_won"),
        money.total("amount_inr").alias("revenue_inr"),
    ]


def by_month_and_line(deals: DataFrame) -> DataFrame:
    """Aggregate bookings by closing month and business line."""
    booked_deals = deals.filter(IS_BOOKED)
    return booked_deals.groupBy("closing_month", "fiscal_year", "pipeline").agg(
        *won_measures()
    )


def fiscal_totals(deals: DataFrame) -> DataFrame:
    """Return bookings and the average non-null deal amount per fiscal year."""
    avg_amount = money.mean("amount_inr").alias("avg_deal_inr")
    return (
        deals.filter(IS_BOOKED).groupBy("fiscal_year").agg(*won_measures(), avg_amount)
    )


def by_fiscal_year(deals: DataFrame) -> DataFrame:
    """Return bookings per fiscal year, oldest first."""
    return fiscal_totals(deals).orderBy("fiscal_year")


def monthly_series(deals: DataFrame) -> DataFrame:
    """Roll up monthly bookings from the rounded business line totals so that the two reconcile."""
    return (
        by_month_and_line(deals)
        .groupBy("closing_month", "fiscal_year")
        .agg(
            F.sum("deals_won").alias("deals_won"),
            money.total("revenue_inr").alias("revenue_inr"),
        )
        .orderBy("closing_month")
    )


def by_calendar_month(deals: DataFrame) -> DataFrame:
    """Aggregate bookings by calendar month across all years."""
    month = F.month("closing_date").alias("month")
    return deals.filter(IS_BOOKED).groupBy(month).agg(*won_measures()).orderBy("month")


def seasonality(deals: DataFrame) -> DataFrame:
    """Return bookings per calendar month with each month's share of total revenue."""
    global_window = Window.partitionBy()
    total_revenue = F.round(F.sum("revenue_inr").over(global_window), 2)
    share_pct = try_divide(100 * col("revenue_inr"), total_revenue)
    return by_calendar_month(deals).withColumn("share_pct", share_pct).orderBy("month")


def yearly_growth(deals: DataFrame) -> DataFrame:
    """Return bookings per fiscal year in crore, with year-over-year growth."""
    start_year = expr(calendar.fiscal_start_year("closing_date")).alias("start_year")
    yearly_totals = (
        deals.filter(IS_BOOKED).groupBy("fiscal_year", start_year).agg(*won_measures())
    )
    prior_year_window = Window.orderBy("start_year").rangeBetween(-1, -1)
    growth = try_divide("revenue_inr", F.max("revenue_inr").over(prior_year_window)) - 1
    return yearly_totals.select(
        "fiscal_year",
        "deals_won",
        money.to_crore(col("revenue_inr")).alias("revenue_cr"),
        (100 * growth).alias("growth_pct"),
    ).orderBy("fiscal_year")


def fiscal_year_to_date(deals: DataFrame) -> DataFrame:
    """Return monthly bookings with fiscal year-to-date running totals."""
    fiscal_month = expr(calendar.fiscal_month("closing_date")).alias("fiscal_month")
    monthly_totals = (
        deals.filter(IS_BOOKED)
        .groupBy("fiscal_year", "closing_month", fiscal_month)
        .agg(expr("count(*) AS deals"), money.stable_sum("amount_inr").alias("revenue"))
    )
    ytd_window = Window.partitionBy("fiscal_year").orderBy("fiscal_month")
    return monthly_totals.select(
        "fiscal_year",
        "closing_month",
        "fiscal_month",
        F.round("revenue", 2).alias("revenue_inr"),
        F.sum("deals").over(ytd_window).alias("deals_to_date"),
        F.round(F.sum("revenue").over(ytd_window), 2).alias("revenue_to_date_inr"),
    )
