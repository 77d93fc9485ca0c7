"""Account revenue and retention metrics.

Deals are aggregated per account before joining to accounts, so large customers do not skew
the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, first, try_divide

from dealmart.common import frames, ordering
from dealmart.common.scratch import materialize
from dealmart.functions import calendar, money
from dealmart.operators.bookings import IS_BOOKED, won_measures

# Columns required from the deals view; `cohort_retention` also requires `closing_date`.
DEAL_COLUMNS = ("is_won", "account_id", "amount_inr")

# Cumulative revenue share covered by each tier and the tiers above it.
TIER_THRESHOLDS = {"A": 0.80, "B": 0.95}
LAST_TIER = "C"


def industry_mix(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate won deals by account industry, which is null if no live account matches."""
    account_totals = (
        deals.filter("is_won = 1")
        .groupBy("account_id")
        .agg(expr("count(*) AS deals"), money.stable_sum("amount_inr").alias("revenue"))
    )
    return (
        account_totals.join(
            accounts.select("id", "industry"), expr("account_id = id"), "left"
        )
        .groupBy("industry")
        .agg(
            F.sum("deals").alias("deals_won"),
            count("id").alias("accounts"),
            money.total("revenue").alias("revenue_inr"),
        )
    )


def top_accounts(deals: DataFrame, accounts: DataFrame, n: int) -> DataFrame:
    """Return the top `n` accounts by won revenue. Only live accounts have a name."""
    account_totals = (
        deals.filter("is_won = 1 AND account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(*won_measures())
    )
    account_names = accounts.selectExpr("id AS account_id", "account_name")
    enriched = account_totals.join(account_names, "account_id", "left").select(
        "account_id", "account_name", "deals_won", "revenue_inr"
    )
    return frames.get_top_n(enriched, n, desc("revenue_inr"), asc("account_id"))


def assign_revenue_tiers(deals: DataFrame) -> DataFrame:
    """Assign each paying account a tier by cumulative revenue share, largest account first.

    The account that reaches a tier's threshold is included in that tier. The running total is
    computed in partitions to avoid processing all accounts in a single task.
    """
    paying_accounts = materialize(
        deals.filter("is_won = 1 AND account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(money.total("amount_inr").alias("revenue_inr"))
        .filter("revenue_inr > 0")
    )
    with_sort_keys = paying_accounts.selectExpr(
        "*",
        "'all' AS book",
        "-revenue_inr AS largest_first",
        "rint(revenue_inr * 100) AS paise",
    )
    running_totals = ordering.with_running_total(
        with_sort_keys, "book", ["largest_first", "account_id"], "paise"
    )
    preceding_share = "(running_total - paise) / group_total"
    when_clauses = " ".join(
        f"WHEN {preceding_share} < {threshold}D THEN '{tier}'"
        for tier, threshold in TIER_THRESHOLDS.items()
    )
    return running_totals.selectExpr(
        "account_id",
        "revenue_inr",
        "running_total / group_total AS cumulative_share",
        f"CASE {when_clauses} ELSE '{LAST_TIER}' END AS tier",
    )


def cohort_retention(deals: DataFrame) -> DataFrame:
    """Compute yearly retention for account cohorts, defined by fiscal year of first booking.

    Account and revenue retention are both relative to the cohort's first year.
    """
    account_years = (
        deals.filter(f"{IS_BOOKED} AND account_id IS NOT NULL")
        .groupBy(
            "account_id",
            expr(calendar.fiscal_year("closing_date")).alias("fiscal_year"),
            expr(calendar.fiscal_start_year("closing_date")).alias("year"),
        )
        .agg(money.stable_sum("amount_inr").alias("revenue"))
    )
    account_window = Window.partitionBy("account_id").orderBy("year")
    cohort_years = (
        account_years.select(
            first("fiscal_year").over(account_window).alias("cohort"),
            (col("year") - first("year").over(account_window)).alias("years_since"),
            "revenue",
        )
        .groupBy("cohort", "years_since")
        .agg(expr("count(*) AS accounts"), money.total("revenue").alias("revenue_inr"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("years_since")

    def ratio_to_first_year(column: str) -> Column:
        return try_divide(column, first(column).over(cohort_window))

    return cohort_years.withColumns(
        {
            "account_retention": ratio_to_first_year("accounts"),
            "revenue_retention": ratio_to_first_year("revenue_inr"),
        }
    )
