"""Annual recurring revenue (ARR) and renewals, derived from the subscription dates of won deals.

Subscriptions are pre-aggregated per account and month or day, so even the largest account's window
partition is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, expr, isnull, row_number, when

from dealmart.errors import InvalidRequestError
from dealmart.functions import calendar, money

# The columns of the deals view that this module reads.
DEAL_COLUMNS = (
    "is_won",
    "account_id",
    "pipeline",
    "amount_inr",
    "subscription_start_date",
    "subscription_end_date",
)

DAYS_PER_YEAR = 365
MOVEMENTS = ("new", "returned", "expanded", "contracted", "churned")


def _select_subscriptions(deals: DataFrame) -> DataFrame:
    """Select won deals with an account and a valid term, `first_day` to `last_day` inclusive."""
    return deals.filter(
        "is_won = 1 AND account_id IS NOT NULL AND subscription_start_date <= subscription_end_date"
    ).selectExpr(
        "account_id",
        "pipeline",
        "amount_inr",
        "subscription_start_date AS first_day",
        "subscription_end_date AS last_day",
    )


def _account_arr_changes(deals: DataFrame) -> DataFrame:
    """Return the non-zero net changes in month-end ARR per account and month.

    Each subscription produces a start and an end event, regardless of its length. Its annual value
    is rounded to whole rupees so that the two cancel out exactly.
    """
    annual_value = (
        f"rint(amount_inr * {DAYS_PER_YEAR} / (datediff(last_day, first_day) + 1))"
    )
    start, end = (
        calendar.month_number(day) for day in ("first_day", "date_add(last_day, 1)")
    )
    return (
        _select_subscriptions(deals)
        .filter("amount_inr > 0")
        .selectExpr("*", f"{annual_value} AS annual")
        .selectExpr(
            "account_id",
            f"stack(2, {start}, annual, {end}, -annual) AS (month, change)",
        )
        .groupBy("account_id", "month")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def revenue_bridge(deals: DataFrame) -> DataFrame:
    """Build the monthly bridge from opening to closing ARR.

    Each account's change is classified as one of the five `MOVEMENTS`. Months with no movement are
    omitted, and future months show the run-off of signed subscriptions.
    """
    account_window = Window.partitionBy("account_id").orderBy("month")
    account_arr = _account_arr_changes(deals).withColumns(
        {
            "level": F.sum("change").over(account_window),
            "is_first": row_number().over(account_window) == 1,
        }
    )
    movements = account_arr.selectExpr(
        "month",
        "change",
        """CASE
            WHEN is_first THEN 'new'
            WHEN level = change THEN 'returned'
            WHEN level = 0 THEN 'churned'
            WHEN change > 0 THEN 'expanded'
            ELSE 'contracted'
        END AS movement""",
        "int(level = change) - int(level = 0) AS more_accounts",
    )
    monthly_totals = movements.groupBy("month").agg(
        *(
            expr(f"sum(IF(movement = '{name}', change, 0)) AS {name}_inr")
            for name in MOVEMENTS
        ),
        F.sum("change").alias("change"),
        F.sum("more_accounts").alias("more_accounts"),
    )
    cumulative_window = Window.orderBy("month")
    closing_arr = F.sum("change").over(cumulative_window)
    return monthly_totals.select(
        expr(calendar.format_month_number("month")).alias("month"),
        (closing_arr - col("change")).alias("opening_inr"),
        *(f"{name}_inr" for name in MOVEMENTS),
        closing_arr.alias("closing_inr"),
        F.sum("more_accounts").over(cumulative_window).alias("accounts"),
    )


def _expirations_with_next_start(deals: DataFrame, grace_days: int) -> DataFrame:
    """Group subscriptions by `last_day` and add the earliest start that could be their renewal.

    This is a forward as-of join. Each expiration is keyed by its earliest eligible renewal date,
    sorted together with the account's start dates, and matched to the first start on or after it.
    """
    eligible_from = (
        f"greatest(date_sub(last_day, {grace_days}), date_add(first_day, 1))"
    )
    daily_events = (
        _select_subscriptions(deals)
        .selectExpr(
            "*",
            f"stack(2, first_day, NULL, {eligible_from}, last_day) AS (day, ends_on)",
        )
        .groupBy("account_id", "pipeline", "day", col("ends_on").alias("last_day"))
        .agg(
            expr("count(*) AS subscriptions"),
            money.stable_sum("amount_inr").alias("value"),
        )
    )
    lookahead_window = Window.partitionBy("account_id", "pipeline").orderBy(desc("day"))
    next_start = F.min(when(isnull("last_day"), col("day"))).over(lookahead_window)
    return daily_events.withColumn("next_start", next_start).filter(
        "last_day IS NOT NULL"
    )


def renewal_outcomes(deals: DataFrame, today: Column, grace_days: int) -> DataFrame:
    """Total renewed, lapsed and pending subscriptions per business line and fiscal year of expiry.

    A subscription is renewed if its account starts a later one in the same business line within
    `grace_days` before or after its end. Otherwise it has lapsed if that period ended before `today`.
    """
    if grace_days < 0:
        raise InvalidRequestError(
            f"A grace period cannot be negative, but is {grace_days}."
        )
    deadline = date_add("last_day", grace_days)
    outcome = (
        when(col("next_start") <= deadline, "renewed")
        .when(deadline < today, "lapsed")
        .otherwise("pending")
    )
    measures = []
    for name in ("renewed", "lapsed", "pending"):
        measures += [
            expr(f"sum(IF(outcome = '{name}', subscriptions, 0)) AS {name}"),
            money.total(f"IF(outcome = '{name}', value, NULL)").alias(f"{name}_inr"),
        ]
    return (
        _expirations_with_next_start(deals, grace_days)
        .withColumn("outcome", outcome)
        .groupBy(
            "pipeline", expr(calendar.fiscal_year("last_day")).alias("fiscal_year")
        )
        .agg(*measures)
        .selectExpr("*", "try_divide(renewed, renewed + lapsed) AS renewal_rate")
    )
