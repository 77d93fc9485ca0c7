"""Marketing cost metrics: campaign budget versus actual cost, and cost per lead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, try_divide

from dealmart.common import frames
from dealmart.functions import calendar, money
from dealmart.operators import payloads

# Expense fields read from the raw payload because the expense view does not expose them.
EXPENSES = payloads.TypedView(
    "Marketing_Expense",
    spend=payloads.number("Spend"),
    spent_on=payloads.date("Spent_On"),
)


def campaign_budgets(campaigns: DataFrame) -> DataFrame:
    """Aggregate budget and cost by campaign type and fiscal year of the start date.

    Many campaigns are missing either budget or cost, so `cost_to_budget` and the overrun metrics
    only include campaigns that have both.
    """
    overrun = "IF(actual_cost > budgeted_cost, actual_cost - budgeted_cost, NULL)"
    comparable_cost = money.total("IF(budgeted_cost IS NULL, NULL, actual_cost)")
    comparable_budget = money.total("IF(actual_cost IS NULL, NULL, budgeted_cost)")
    fiscal_year = expr(calendar.fiscal_year("start_date")).alias("fiscal_year")
    return campaigns.groupBy(fiscal_year, "campaign_type").agg(
        expr("count(*) AS campaigns"),
        money.total("budgeted_cost").alias("budget"),
        money.total("actual_cost").alias("cost"),
        expr(f"count({overrun}) AS overruns"),
        money.total(overrun).alias("overrun_cost"),
        try_divide(comparable_cost, comparable_budget).alias("cost_to_budget"),
    )


def cost_per_lead(
    campaigns: DataFrame, expenses: DataFrame, leads: DataFrame
) -> DataFrame:
    """Divide each month's campaign costs and other expenses by the leads created that month.

    Campaign costs are assigned to the start month. Leads do not reference campaigns, so this is a
    blended cost without attribution. Undated rows go into a null month to preserve the totals.
    """
    facts = frames.stack(
        campaigns.selectExpr(
            f"{calendar.month_label('start_date')} AS month", "actual_cost"
        ),
        expenses.selectExpr(f"{calendar.month_label('spent_on')} AS month", "spend"),
        leads.selectExpr("created_month AS month", "is_converted"),
    )
    monthly_totals = facts.groupBy("month").agg(
        money.total("coalesce(actual_cost, 0)").alias("campaign_cost"),
        money.total("coalesce(spend, 0)").alias("other_expenses"),
        count("is_converted").alias("leads"),
        expr("count_if(is_converted = 1) AS converted"),
    )
    return monthly_totals.selectExpr(
        "*",
        "try_divide(campaign_cost + other_expenses, leads) AS cost_per_lead",
        "try_divide(campaign_cost + other_expenses, converted) AS cost_per_conversion",
    )
